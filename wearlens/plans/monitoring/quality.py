"""Jobs that evaluate prediction quality and fairness across machine types."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from wearlens import stages
from wearlens.domain import LABEL, MAX_FNR_DIFFERENCE
from wearlens.functions.columns import period_start
from wearlens.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    rate,
    rate_columns,
    sum_columns,
)
from wearlens.functions.sensors import has_known_type, explode_type_groups
from wearlens.models.scoring import score
from wearlens.operators.evaluation import (
    build_classification_report,
    join_predictions_to_labels,
    sweep_thresholds,
)
from wearlens.operators.fairness import confusion_by_type, summarize_fairness
from wearlens.plans.inputs import load_features_and_forest
from wearlens.runtime import checkpoint, create_local_dataframe
from wearlens.sources.run_folder import RunFolder
from wearlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _audit_current_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> stages.FairnessReport:
    if "machine_type" in read_table(spark, data_dir, "sensor_readings").columns:
        features, forest = load_features_and_forest(spark, data_dir)
        scored = score(features.labelled, forest)
    else:
        log.warning(
            "The readings have no machine type, so the fairness report is empty"
        )
        scored = create_local_dataframe(
            spark, [], f"machine_type string, {LABEL} int, predicted int"
        )
    return stages.audit_fairness(scored, RunFolder(spark, output_dir))


def _load_outcomes_for_known_types(
    spark: SparkSession,
    data_dir: str,
    *prediction_cols: Column | str,
    of_reading: Sequence[str] = (),
) -> DataFrame:
    readings = read_table(spark, data_dir, "sensor_readings").filter(has_known_type())
    predictions = read_table(spark, data_dir, "prediction_log")
    return join_predictions_to_labels(
        predictions, readings, prediction_cols, ["machine_type", *of_reading]
    )


def fairness_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how well the current forest serves each machine type, and write ``fairness_report.json``.

    All labelled readings count. A type is biased if its predicted failure rate is more than 0.1 off the actual
    one, or if its false positive and false negative rates differ by more than 0.15.
    """
    return _audit_current_forest(spark, data_dir, output_dir).by_type


def fairness_verdict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide whether the current forest is biased across machine types, and write ``fairness_report.json``.

    It is if a type is biased on its own, or if the types' false negative rates differ by more than 0.05 or
    a factor of 2, or one of them exceeds 0.08.
    """
    return _audit_current_forest(spark, data_dir, output_dir).verdict


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with averages and accuracy, for every serving model."""
    predictions = read_table(spark, data_dir, "prediction_log")
    readings = read_table(spark, data_dir, "sensor_readings")
    outcomes = join_predictions_to_labels(
        predictions, readings, ["model_tag", "predicted"]
    )
    return build_classification_report(
        outcomes.groupBy("model_tag").agg(*confusion_counts(weight="count")),
        ["model_tag"],
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false negatives and false positives at every alert threshold, per serving model and machine type.

    ``recommended`` marks the highest threshold with a false negative rate of at most 8%.
    """
    outcomes = _load_outcomes_for_known_types(
        spark, data_dir, "model_tag", "failure_prob"
    )
    return sweep_thresholds(outcomes, ["model_tag", "machine_type"])


def fairness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test logged predictions for bias across machine types, per model and month."""
    group_keys = ["model_tag", "month_start"]
    month = period_start("scored_at", "month")
    outcomes = _load_outcomes_for_known_types(
        spark, data_dir, "model_tag", month, "predicted"
    )
    return summarize_fairness(
        confusion_by_type(outcomes, group_keys, weight="count"), group_keys
    ).selectExpr(
        *group_keys,
        "sample_size AS pairs",
        "type_count",
        "biased_types",
        "demographic_parity",
        "parity_band",
        "min_fnr",
        "max_fnr",
        "fnr_ratio",
        "worst_type",
        "fnr_disparity",
        "bias_detected",
    )


def fairness_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the false negative rate of logged predictions per plant and machine type with the fleet-wide rate."""
    outcomes = _load_outcomes_for_known_types(
        spark, data_dir, "predicted", of_reading=["plant_id"]
    )
    groups = outcomes.select("*", explode_type_groups()).groupBy(
        "plant_id", "type_group"
    )
    counts = checkpoint(groups.agg(*confusion_counts(weight="count")))
    # Small enough to broadcast: one row for each of the three machine types, plus one overall.
    fleet_rates = (
        counts.groupBy("type_group")
        .agg(*sum_columns("tp", "fn"))
        .select("type_group", rate("false_negative_rate").alias("fleet_fnr"))
    )
    return counts.join(broadcast(fleet_rates), "type_group").select(
        "plant_id",
        "type_group",
        *CONFUSION_CELLS,
        *rate_columns("false_negative_rate", "false_positive_rate"),
        "fleet_fnr",
        (rate("false_negative_rate") - col("fleet_fnr") > MAX_FNR_DIFFERENCE).alias(
            "lagging"
        ),
    )
