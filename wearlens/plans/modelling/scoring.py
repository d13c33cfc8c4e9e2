"""Jobs that score stored readings and incoming sensor files with the stored forests."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    try_divide,
    when,
)

from wearlens import model_run
from wearlens.domain import FAILURE_MODES, LABEL, MIN_FAILURE_EXAMPLES
from wearlens.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    predicted_class,
    rate_columns,
    safe_divide,
    sum_columns,
)
from wearlens.functions.sensors import type_group, explode_type_groups
from wearlens.models.forest import Forest, get_forest_node_counts, load_forest
from wearlens.models.registry import ModelRegistry
from wearlens.models.scoring import failure_probability, count_readings_per_leaf, score
from wearlens.models.structure import node_paths
from wearlens.operators.evaluation import build_classification_report
from wearlens.plans.inputs import feature_set, load_features_and_forest
from wearlens.runtime import checkpoint, map_concurrently, resolve_output_dir
from wearlens.sources import sensor_files
from wearlens.sources.outputs import save_table
from wearlens.sources.tables import read_table

FORESTS_PER_PASS = 8


def score_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every reading with the current forest and write the ``scores`` table.

    If ``model_dir`` is set, use the forest, feature list and imputation values that a training job saved there.
    """
    features, forest = load_features_and_forest(spark, data_dir, model_dir=model_dir)
    scores = score(features.filled, forest).selectExpr(
        "reading_id",
        f"bigint({forest.model_id}) AS model_id",
        "1 - failure_prob AS no_failure_prob",
        "failure_prob",
        "predicted",
    )
    return save_table(scores, f"{resolve_output_dir(spark, output_dir)}/scores")


def predict_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict failure for every line of the incoming sensor files using a saved model, without training.

    If ``model_dir`` is not set, the current stored forest is first saved under ``scoring_model``, with imputation
    values computed from the stored readings. Writes ``file_predictions`` and ``prediction_quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(spark, model_dir or f"{output_path}/scoring_model")
    if not model_dir:
        trees = read_table(spark, data_dir, "forest_trees")
        current_id = max(get_forest_node_counts(trees))
        if not registry.saved_paths() or current_id not in get_forest_node_counts(
            registry.load_current()
        ):
            fill_values = feature_set(spark, data_dir).fill_values
            registry.publish(
                trees.filter(col("model_id") == current_id), fill_values=fill_values
            )
    validated_lines = sensor_files.validate_files(
        read_table(spark, data_dir, "sensor_files")
    )
    return model_run.predict_lines(registry.folder, validated_lines, output_path)


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current forest's precision, recall, F1 and support per class on the test set."""
    features, forest = load_features_and_forest(spark, data_dir)
    return build_classification_report(
        score(features.test, forest).agg(*confusion_counts())
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every stored forest with the current one on labelled readings, by machine type and overall ('all').

    ``changed`` counts differing predictions, and ``caught_only_here`` counts failures that this version detects
    but the current forest misses. Forests are scored in batches, one pass over the readings per batch, so more
    versions require more passes but no more memory.
    """
    features, current_forest = load_features_and_forest(spark, data_dir)
    trees = read_table(spark, data_dir, "forest_trees")
    batch_results = []
    previous_ids = list(get_forest_node_counts(trees))[:-1]
    for start in range(0, max(len(previous_ids), 1), FORESTS_PER_PASS):
        batch_ids = previous_ids[start : start + FORESTS_PER_PASS]
        batch_forests = map_concurrently(
            spark,
            lambda model_id: load_forest(trees.filter(trees.model_id == model_id)),
            batch_ids,
        )
        comparison = checkpoint(
            _compare_with_last_forest(
                features.labelled, [*batch_forests, current_forest]
            )
        )
        batch_results.append(
            comparison.filter(col("model_id") != current_forest.model_id)
            if batch_results
            else comparison
        )
    return reduce(DataFrame.union, batch_results)


def _compare_with_last_forest(
    labelled: DataFrame, forests: Sequence[Forest]
) -> DataFrame:
    score_cols = [
        failure_probability(labelled, forest).alias(f"score{i}")
        for i, forest in enumerate(forests)
    ]
    stack_args = ", ".join(
        f"bigint({forest.model_id}), score{i}" for i, forest in enumerate(forests)
    )
    return (
        labelled.select("machine_type", LABEL, *score_cols)
        .selectExpr(
            "*", f"stack({len(forests)}, {stack_args}) AS (model_id, failure_prob)"
        )
        .select(
            "model_id",
            explode_type_groups(),
            LABEL,
            predicted_class().alias("predicted"),
            predicted_class(f"score{len(forests) - 1}").alias("by_current"),
        )
        .groupBy("model_id", "type_group")
        .agg(
            *confusion_counts(),
            expr("count_if(predicted != by_current) AS changed"),
            expr(
                f"count_if({LABEL} = 1 AND predicted > by_current) AS caught_only_here"
            ),
        )
        .select(
            "model_id",
            "type_group",
            *CONFUSION_CELLS,
            *rate_columns("accuracy", "f1_score", "false_negative_rate"),
            "changed",
            "caught_only_here",
        )
    )


def missed_failures_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current forest's false negatives by failure mode and machine type, flagging small samples.

    A failure is counted under each of its modes, under 'none' if it has none, and always under 'any'.
    """
    features, forest = load_features_and_forest(spark, data_dir, *FAILURE_MODES)
    recorded_modes = array_compact(
        array(*(when(col(mode) == 1, mode) for mode in FAILURE_MODES))
    )
    modes = array_append(
        when(size(recorded_modes) > 0, recorded_modes).otherwise(lit(["none"])), "any"
    )
    return (
        score(features.filled.filter(f"{LABEL} = 1"), forest)
        .withColumn("failure_mode", explode(modes))
        .groupBy(type_group(), "failure_mode")
        .agg(
            count("*").alias("failures"),
            expr("count_if(predicted = 0) AS missed"),
            expr("avg(1 - predicted) AS miss_rate"),
            avg("failure_prob").alias("mean_failure_prob"),
            (count("*") < MIN_FAILURE_EXAMPLES).alias("scarce"),
        )
    )


def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and failures at every node of the current forest, with its share of current and training data.

    Branches where the two shares differ show where current readings have drifted from the training data.
    Readings are counted only at the leaves; the counts are then rolled up to each leaf's ancestors.
    """
    features, forest = load_features_and_forest(spark, data_dir)
    trees = read_table(spark, data_dir, "forest_trees").filter(
        col("model_id") == forest.model_id
    )
    return (
        node_paths(trees)
        .join(
            count_readings_per_leaf(features.filled, forest),
            ["tree_id", "node_no"],
            "left",
        )
        .withColumn("passed_no", explode("path"))
        .groupBy("tree_id", "passed_no")
        .agg(
            *sum_columns("readings", "labelled", "failures"),
            expr(
                "max(node.samples / root_samples) FILTER (WHERE node_no = passed_no) AS training_share"
            ),
        )
        .select(
            "tree_id",
            col("passed_no").alias("node_no"),
            "readings",
            "labelled",
            "failures",
            try_divide("failures", "labelled").alias("failure_rate"),
            safe_divide("readings", "max(readings) OVER (PARTITION BY tree_id)").alias(
                "reading_share"
            ),
            "training_share",
        )
    )
