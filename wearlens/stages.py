"""Pipeline stages of a model run. Each writes its artifact to the run folder and returns its result.

The stages are shared by standalone jobs, which use the stored forest, and the full pipeline, which trains its own.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import NumericType

from wearlens.domain import FAILURE_MODES, FEATURES, LABEL, SENSORS
from wearlens.errors import require_columns
from wearlens.functions.metrics import (
    TOTAL_COUNT_SQL,
    CONFUSION_CELLS,
    rate,
    sum_columns,
)
from wearlens.functions.sensors import with_model_inputs
from wearlens.models import shapley, structure, surrogate
from wearlens.models.forest import Forest, load_forest
from wearlens.models.scoring import score
from wearlens.models.training import STANDARD_FOREST, ForestSettings, fit_forest
from wearlens.operators.drift import detect_drift_from_counts, moments, value_counts
from wearlens.operators.evaluation import build_classification_report
from wearlens.operators.fairness import (
    OVERALL_RATES,
    compute_fairness_by_type,
    confusion_by_type,
    summarize_fairness,
)
from wearlens.operators.features import FeatureSet
from wearlens.operators.split import seeded_sample
from wearlens.runtime import (
    checkpoint,
    materialize,
    create_local_dataframe,
    run_concurrently,
)
from wearlens.sources.outputs import save_table
from wearlens.sources.run_folder import DRIFT_COLUMNS, RunFolder

log = logging.getLogger(__name__)

FEATURE_TABLE = "features"
EXPLANATION_SAMPLE_SIZE = 100

VERDICT_COLUMNS = (
    *OVERALL_RATES,
    "demographic_parity",
    "parity_band",
    "min_fnr",
    "max_fnr",
    "fnr_difference",
    "fnr_ratio",
    "worst_type",
    "fnr_disparity",
    "bias_detected",
    "h_failures",
    "l_failures",
)


class TrainedModel(NamedTuple):
    forest: Forest
    scored_test: DataFrame


class FairnessReport(NamedTuple):
    by_type: DataFrame
    verdict: DataFrame


def build_validated_features(
    readings: DataFrame, splits: Sequence[str] = ()
) -> FeatureSet:
    """Build the feature set, validating that the readings are non-empty and include all sensors and labels."""
    require_columns(
        readings, ("reading_id", "machine_type", *SENSORS, LABEL, *FAILURE_MODES)
    )
    features = FeatureSet(readings, splits=splits)
    features.profile.check()
    return features


def prepare(features: FeatureSet, run: RunFolder) -> DataFrame:
    """Write the imputed feature table."""
    return save_table(features.table, run.path(FEATURE_TABLE))


def train(
    features: FeatureSet,
    run: RunFolder,
    settings: ForestSettings = STANDARD_FOREST,
    boost: Column | None = None,
) -> TrainedModel:
    """Fit a forest on the training set, evaluate it on the test set, and save it with its metrics and first tree."""
    train_df = with_model_inputs(features.train, settings.features)
    test_df = features.test
    holdout = features.holdout
    holdout.check_sizes()
    trees = fit_forest(
        train_df, settings, boost=boost, model_id=run.models.next_model_id()
    )
    forest = load_forest(trees, features=settings.features)
    scored = materialize(
        score(test_df, forest).select(
            "reading_id", "machine_type", LABEL, "failure_prob", "predicted"
        )
    )
    counts_by_type = checkpoint(confusion_by_type(scored))
    overall_counts = counts_by_type.agg(*sum_columns(*CONFUSION_CELLS)).filter(
        f"{TOTAL_COUNT_SQL} > 0"
    )
    class_metrics, fnr_by_type, importances, first_tree = run_concurrently(
        features.spark,
        build_classification_report(overall_counts).collect,
        counts_by_type.select("machine_type", rate("false_negative_rate")).collect,
        structure.impurity_importance(trees, settings.features).collect,
        structure.describe_nodes(
            trees.filter(col("tree_id") == int(forest.tree_id[0]))
        ).collect,
    )
    metrics = {
        "accuracy": class_metrics[0].accuracy if class_metrics else 0.0,
        "train_size": holdout.train_size,
        "test_size": holdout.test_size,
        "dataset_size": holdout.train_size + holdout.test_size,
        "classification_report": [row.asDict() for row in sorted(class_metrics)],
        "false_negative_rate_by_type": dict(sorted(fnr_by_type)),
    }
    log.info(
        "Test accuracy %.4f on %d readings", metrics["accuracy"], holdout.test_size
    )
    for row in sorted(class_metrics):
        log.info("%s: precision %.3f, recall %.3f, F1 %.3f, support %d", *row[:5])
    log.info("False negative rate by type: %s", metrics["false_negative_rate_by_type"])

    run.models.publish(trees, settings.features, features.fill_values)
    run.write_metrics(metrics, importances)
    run.write_tree_graph(first_tree)
    return TrainedModel(forest, scored)


def explanation_sample(features: FeatureSet) -> DataFrame:
    """Return a deterministic sample of training rows for global explanations.

    Planned on its own, the sample is a per-task top-k. Planned under a Python function, it would sort all rows.
    """
    return checkpoint(seeded_sample(features.train, EXPLANATION_SAMPLE_SIZE, "sample"))


def select_cases_to_explain(features: FeatureSet) -> DataFrame:
    """Select the test reading with the lowest ID in each class and add its ``sample_type``."""
    min_ids = [
        min_id
        for _, min_id in features.test.groupBy(LABEL).agg(F.min("reading_id")).collect()
    ]
    cases = features.filled.filter(col("reading_id").isin(min_ids))
    return cases.withColumn(
        "sample_type", expr(f"if({LABEL} = 1, 'failure', 'non_failure')")
    )


def explain_cases_by_surrogate(
    features: FeatureSet, forest: Forest, run: RunFolder
) -> DataFrame:
    """Explain the two selected cases with local linear surrogates and write the LIME file."""
    bins = surrogate.feature_bins(features.train).collect()
    terms = surrogate.surrogate_terms(
        select_cases_to_explain(features), forest, bins, ["reading_id", "sample_type"]
    )
    terms = checkpoint(
        terms.select(
            "reading_id",
            "feature",
            "sample_type",
            "bin_no",
            "term",
            "importance",
            "failure_prob",
        )
    )
    run.write_lime(terms.collect())
    return terms


def explain_cases_by_shapley(
    features: FeatureSet, forest: Forest, run: RunFolder
) -> DataFrame:
    """Compute SHAP values for the probability of each case's true class and write them to the SHAP file."""
    scored = score(select_cases_to_explain(features), forest)
    is_failure = col("sample_type") == "failure"
    shap_value = col("shap_value")
    contributions = checkpoint(
        shapley.shap_values(
            scored, forest, ["reading_id", "sample_type", "failure_prob"]
        ).select(
            "reading_id",
            "feature",
            "sample_type",
            "feature_value",
            when(is_failure, shap_value).otherwise(0 - shap_value).alias("shap_value"),
            when(is_failure, forest.base_value)
            .otherwise(1 - forest.base_value)
            .alias("base_value"),
            "failure_prob",
        )
    )
    run.write_shap(cases=contributions.collect(), importances=None)
    return contributions


def rank_features_by_shapley(
    features: FeatureSet, forest: Forest, run: RunFolder
) -> DataFrame:
    """Rank the features on the explanation sample and write their global importances to the SHAP file."""
    summary = shapley.summarize_contributions(
        shapley.shap_values(explanation_sample(features), forest, [])
    )
    importances = checkpoint(
        summary.select("feature", "mean_abs_shap", "importance", "rank_no")
    )
    run.write_shap(cases=None, importances=importances.collect())
    return importances


def _test_split_drift(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    flagged_df = split_df.withColumn("is_test", expr("split_name = 'test'"))
    counts = checkpoint(value_counts(flagged_df, ["is_test"], columns))
    stats = (
        moments(counts, ["is_test"])
        .groupBy("feature")
        .pivot("is_test", [False, True])
        .agg(F.max("mean"), F.max("std"))
        .toDF("feature", "train_mean", "train_std", "test_mean", "test_std")
    )
    results = detect_drift_from_counts(counts, "is_test").join(stats, "feature")
    return checkpoint(
        results.withColumn("note", lit(None).cast("string")).select(*DRIFT_COLUMNS)
    )


def _summarize_error(error: PySparkException | Py4JJavaError) -> str:
    """Return the first line of the error message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def _test_drift_with_fallback(
    split_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Test all columns for drift in one pass, retrying individually on failure. Return results and errors by column."""
    try:
        return _test_split_drift(split_df, columns), {}
    except (PySparkException, Py4JJavaError):
        results, errors = [], {}
        for column in columns:
            try:
                results.append(_test_split_drift(split_df, [column]))
            except (PySparkException, Py4JJavaError) as error:
                log.exception("The drift test of %s failed", column)
                errors[column] = _summarize_error(error)
        if not results:
            raise
        return reduce(DataFrame.union, results), errors


def compare_train_and_test(
    split_df: DataFrame, run: RunFolder, columns: Sequence[str]
) -> DataFrame:
    """Test columns for drift between the training and test sets and write the drift report.

    Non-numeric and untestable columns are reported as not drifted, with the reason in ``note``. The report
    file also records the cause of each failed test in ``error``.
    """
    numeric = [
        name
        for name in columns
        if isinstance(split_df.schema[name].dataType, NumericType)
    ]
    report, errors = _test_drift_with_fallback(split_df, numeric)
    tested = {row.feature for row in report.select("feature").collect()}
    notes = {
        name: "not testable" if name in numeric else "non-numeric"
        for name in columns
        if name not in tested
    }
    if tested and notes:
        untested_df = create_local_dataframe(
            split_df.sparkSession,
            [(name, False, 1.0, note) for name, note in notes.items()],
            "feature string, drift_detected boolean, p_value double, note string",
        )
        report = report.unionByName(untested_df, allowMissingColumns=True)
    rows = sorted(report.collect(), key=lambda row: columns.index(row.feature))
    run.write_drift(rows, errors)
    num_drifted = sum(row.drift_detected for row in rows)
    log.info(
        "%d of %d features drifted (%.1f%%)",
        num_drifted,
        len(tested),
        100 * num_drifted / max(len(tested), 1),
    )
    return report


def audit_fairness(scored: DataFrame, run: RunFolder) -> FairnessReport:
    """Audit labelled, scored readings for fairness by machine type and write the fairness report."""
    counts = checkpoint(confusion_by_type(scored))
    report = FairnessReport(
        compute_fairness_by_type(counts),
        summarize_fairness(counts).select(*VERDICT_COLUMNS),
    )
    by_type, summary = run_concurrently(
        scored.sparkSession, report.by_type.collect, report.verdict.first
    )
    run.write_fairness(by_type, summary)
    if summary and summary.fnr_disparity:
        log.warning(
            "The types' false negative rates range from %.4f to %.4f",
            summary.min_fnr,
            summary.max_fnr,
        )
        if summary.worst_type == "H":
            log.warning(
                "Type H fares worst, and its failure examples may be too scarce: %d against %d of type L",
                summary.h_failures,
                summary.l_failures,
            )
    return report
