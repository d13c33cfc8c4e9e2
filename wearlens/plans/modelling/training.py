"""Jobs that train failure models. Each fits on the training set only and returns scores for the test set."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from wearlens import stages
from wearlens.domain import FAILURE_MODES, FEATURES, LABEL
from wearlens.functions.metrics import confusion_counts, rate_columns
from wearlens.functions.sensors import TYPE_H_FEATURES, is_labelled
from wearlens.models import per_plant
from wearlens.models.forest import load_forest
from wearlens.models.scoring import failure_probability
from wearlens.models.training import STANDARD_FOREST, ForestSettings, fit_forest
from wearlens.operators.split import TEST_SPLIT
from wearlens.operators.weights import failure_boost
from wearlens.plans.inputs import feature_set, load_prepared_features
from wearlens.runtime import map_concurrently, materialize, resolve_output_dir
from wearlens.sources.outputs import save_table
from wearlens.sources.run_folder import RunFolder

log = logging.getLogger(__name__)

# A single failure mode follows one simple physical rule, so a small forest is enough to learn it.
FAILURE_MODE_FOREST_SETTINGS = ForestSettings(tree_count=20, max_depth=6)


def train_failure_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = STANDARD_FOREST,
    features_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the class-balanced random forest that predicts machine failure.

    Writes ``rf_model`` (backing up the previous version), ``model_metrics.json`` and the top levels of the
    first tree as ``model_decision_tree.dot``. Fails if there are fewer than 10 training rows.
    """
    features = load_prepared_features(spark, data_dir, features_dir, [TEST_SPLIT])
    return stages.train(
        features, RunFolder(spark, output_dir), settings
    ).scored_test.drop("machine_type")


def train_type_weighted_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = STANDARD_FOREST,
    features_dir: str | None = None,
) -> DataFrame:
    """Train and save the failure forest, upweighting type H and M failures to reduce their false negatives."""
    features = load_prepared_features(spark, data_dir, features_dir, [TEST_SPLIT])
    segment_counts = features.train.selectExpr(
        f"count_if(machine_type = 'H' AND {LABEL} = 1)",
        f"count_if(machine_type = 'H' AND {LABEL} = 0)",
        f"count_if(machine_type = 'M' AND {LABEL} = 1)",
    )
    log.info(
        "Training on %d type H failures, %d type H non-failures and %d type M failures",
        *segment_counts.first(),
    )
    return stages.train(
        features, RunFolder(spark, output_dir), settings, failure_boost()
    ).scored_test


def train_interaction_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = STANDARD_FOREST,
    features_dir: str | None = None,
) -> DataFrame:
    """Train and save the failure forest with the six optional type H interaction features.

    The per-type false negative rates in ``model_metrics.json`` show whether the features close the gap between types.
    """
    settings = replace(settings, features=(*FEATURES, *TYPE_H_FEATURES))
    features = load_prepared_features(spark, data_dir, features_dir, [TEST_SPLIT])
    return stages.train(features, RunFolder(spark, output_dir), settings).scored_test


def train_failure_mode_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one forest per failure mode and return per-mode probabilities for the test set.

    Modes are multi-label, so a reading's scores need not sum to 1. A mode with no positive training examples scores 0.
    """
    features = feature_set(spark, data_dir, *FAILURE_MODES)
    train, test = features.train, features.test
    has_positives = train.agg(
        *(bool_or(col(mode) == 1).alias(mode) for mode in FAILURE_MODES)
    ).first()

    def fit_and_score_mode(mode: str) -> Column:
        if not has_positives[mode]:
            return lit(0.0)
        trees = fit_forest(
            train.filter(is_labelled(mode)), FAILURE_MODE_FOREST_SETTINGS, label=mode
        )
        return failure_probability(test, load_forest(trees))

    score_cols = map_concurrently(spark, fit_and_score_mode, FAILURE_MODES)
    stack_args = ", ".join(f"'{mode}', {mode}, {mode}_prob" for mode in FAILURE_MODES)
    return (
        test.withColumns(
            {f"{mode}_prob": score for mode, score in zip(FAILURE_MODES, score_cols)}
        )
        .selectExpr(
            "reading_id",
            f"stack({len(score_cols)}, {stack_args}) AS (failure_mode, mode_label, mode_prob)",
        )
        .filter(is_labelled("mode_label"))
    )


def train_forest_per_plant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = per_plant.PLANT_FOREST,
) -> DataFrame:
    """Train and evaluate a separate failure forest for every plant.

    A plant with fewer than 10 training rows is 'too_small' and gets no scores; a 'single_class' plant always predicts
    that class. Writes ``plant_forests`` (where ``model_id`` is the plant ID), ``plant_scores`` and ``plant_metrics``.
    Each fit uses at most ``settings.max_train_rows`` of the plant's training rows, and ``fit_size`` in the metrics
    records the number used. Every test row is scored.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features = feature_set(spark, data_dir, "plant_id")
    plants = materialize(per_plant.size_plants(features.split))
    trees = save_table(
        per_plant.fit_plant_forests(features.train, plants, settings),
        f"{output_path}/plant_forests",
    )
    scored = save_table(
        per_plant.score_by_plant(features.test, plants, trees, settings),
        f"{output_path}/plant_scores",
    )
    metric_cols = rate_columns(
        "accuracy", "precision_score", "recall_score", "f1_score"
    )
    metrics = (
        scored.dropna(subset="predicted")
        .groupBy("plant_id")
        .agg(*confusion_counts())
        .select("*", *metric_cols)
    )
    plants_with_fit_size = plants.join(per_plant.fit_sizes(trees), "plant_id", "left")
    save_table(
        plants_with_fit_size.join(metrics, "plant_id", "left"),
        f"{output_path}/plant_metrics",
    )
    return scored
