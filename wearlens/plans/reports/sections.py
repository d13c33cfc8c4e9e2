"""Compliance report sections as flat tables across all runs.

Only the latest version of each artifact is used. Runs whose artifact is missing or malformed produce no rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, inline

from wearlens.reporting import sections
from wearlens.sources.artifacts import read_latest_artifacts
from wearlens.sources.tables import read_table


def _load_section_rows(
    spark: SparkSession, data_dir: str, section: Column, *artifact_names: str
) -> DataFrame:
    artifacts_df = sections.read_report_artifacts(
        read_table(spark, data_dir, "run_artifacts"), *artifact_names
    )
    return artifacts_df.select("run_id", inline(section))


def _singleton_or_empty_array(record: Column) -> Column:
    return array_compact(array(record))


def report_drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-feature drift table, with status labels and formatted p-values."""
    return _load_section_rows(spark, data_dir, sections.drift_table(), "drift")


def report_drift_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's drift rate, traffic light status and retraining flag (set above 30% drift)."""
    artifacts_df = read_latest_artifacts(
        read_table(spark, data_dir, "run_artifacts"), drift=sections.DRIFT_FLAGS_READER
    )
    return artifacts_df.select(
        "run_id", inline(_singleton_or_empty_array(sections.drift_status()))
    )


def drift_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feature whose drift test failed or was skipped in a run, with the cause.

    The drift report counts these as not drifted, so each row also has the run's drift rate excluding them.
    """
    artifacts_df = read_latest_artifacts(
        read_table(spark, data_dir, "run_artifacts"), drift=sections.DRIFT_CAUSES_READER
    )
    drift_stats_df = artifacts_df.withColumn("others", sections.drift_among_tested())
    return drift_stats_df.select(
        "run_id", inline(sections.untested_features()), "others.*"
    )


def report_fairness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's performance metrics by machine type, formatted as percentages."""
    return _load_section_rows(spark, data_dir, sections.fairness_table(), "fairness")


def report_fnr_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false negative rate (FNR) disparity and type H failure scarcity for runs flagged for unequal FNR."""
    return _load_section_rows(
        spark, data_dir, _singleton_or_empty_array(sections.fnr_disparity()), "fairness"
    )


def report_top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's top five features with display names, and check that all importances sum to one."""
    return _load_section_rows(spark, data_dir, sections.top_importances(), "metrics")


def importance_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's feature rankings by model importance and by SHAP importance."""
    return _load_section_rows(
        spark, data_dir, sections.importance_rankings(), "metrics", "shap"
    )


def report_lime_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five LIME terms by magnitude for every explained case in each run."""
    return _load_section_rows(spark, data_dir, sections.lime_terms(), "lime")


def report_shap_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five SHAP contributions by magnitude for the first two explained cases in each run."""
    return _load_section_rows(spark, data_dir, sections.shap_terms(), "shap")


def report_oversight_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first three logged human decisions in file order, with the total decision count."""
    return _load_section_rows(
        spark, data_dir, sections.oversight_entries(), "oversight"
    )
