"""Splitting, sampling and weighting labelled readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wearlens import stages
from wearlens.domain import FEATURES, LABEL
from wearlens.functions.sensors import is_labelled, type_group
from wearlens.operators.split import Holdout, stratified_holdout
from wearlens.operators.weights import balanced_weight, class_sizes, failure_boost
from wearlens.plans.inputs import feature_set
from wearlens.runtime import materialize
from wearlens.sources.tables import deduplicate, read_table


def _load_labels_and_split(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, Holdout]:
    readings_df = read_table(spark, data_dir, "sensor_readings").filter(is_labelled())
    labelled_df = materialize(
        deduplicate(readings_df, "reading_id", *extra_columns, LABEL)
    )
    return labelled_df, stratified_holdout(labelled_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled readings 80/20, stratified by label and deterministic across clusters.

    Raises with fewer than 10 training rows. Warns with fewer than 5 test rows or if the split cannot be stratified.
    """
    labelled_df, holdout = _load_labels_and_split(spark, data_dir)
    holdout.check_sizes()
    return labelled_df.select("reading_id", LABEL, holdout.split_name())


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible random sample of 100 training readings used for global explanations."""
    sample_df = stages.explanation_sample(feature_set(spark, data_dir))
    return sample_df.select("reading_id", "sample_no", LABEL, *FEATURES)


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class-balanced sample weights for the training readings.

    ``custom_weight`` also upweights the rare failures of types H (8x) and M (1.2x).
    """
    labelled_df, holdout = _load_labels_and_split(spark, data_dir, "machine_type")
    train_df = labelled_df.filter(~holdout.is_held_out)
    weight = balanced_weight(class_sizes(train_df))
    return train_df.withColumns(
        {"balanced_weight": weight, "custom_weight": weight * failure_boost()}
    )


def weight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count and share of total sample weight for each machine type and class."""
    labelled_df, holdout = _load_labels_and_split(spark, data_dir, "machine_type")
    segments_df = (
        labelled_df.filter(~holdout.is_held_out)
        .groupBy(type_group(), LABEL)
        .agg(expr("count(*) readings"))
    )
    # At most eight segments. Classes have equal total weight, so a segment's weight is its fraction of its class.
    weighted_df = segments_df.withColumns(
        {
            "boost": failure_boost("type_group"),
            "balanced": col("readings")
            / F.sum("readings").over(Window.partitionBy(LABEL)),
        }
    )
    return weighted_df.selectExpr(
        "* EXCEPT (balanced)",
        "balanced / sum(balanced) OVER () AS balanced_share",
        "balanced * boost / sum(balanced * boost) OVER () AS custom_share",
    )
