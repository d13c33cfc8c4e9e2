"""Overviews of all past runs: artifact inventory, compliance reports, health and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, max_by

from wearlens.functions.columns import string_array_literal
from wearlens.functions.metrics import RATE_NAMES
from wearlens.operators.ordered import with_previous_value
from wearlens.reporting import sections
from wearlens.reporting.compliance import publish_reports
from wearlens.reporting.dashboard import PAGE_READERS, run_health
from wearlens.reporting.sections import READERS
from wearlens.runtime import resolve_output_dir
from wearlens.sources import artifacts
from wearlens.sources.artifacts import (
    ArtifactReader,
    json_reader,
    read_latest_artifacts,
)
from wearlens.sources.outputs import save_table
from wearlens.sources.run_folder import TYPE_METRIC_FIELDS
from wearlens.sources.tables import read_table


def _load_runs_with_artifacts(
    spark: SparkSession, data_dir: str, **readers: ArtifactReader
) -> DataFrame:
    """Every run, with null in place of each file that is missing or broken."""
    artifacts_df = read_latest_artifacts(
        read_table(spark, data_dir, "run_artifacts"), **readers
    )
    return read_table(spark, data_dir, "training_runs").join(
        artifacts_df, "run_id", "left"
    )


def artifact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's expected artifacts with availability, write count and whether the latest version parses."""
    writes_df = read_table(spark, data_dir, "run_artifacts").filter(
        col("file_name").isin(*artifacts.EXPECTED_FILES)
    )
    available_df = (
        writes_df.withColumn("readable", artifacts.is_readable())
        .groupBy("run_id", "file_name")
        .agg(
            count("*").alias("writes"),
            *(
                max_by(name, "artifact_id").alias(name)
                for name in ("readable", "artifact_id", "written_at")
            ),
        )
    )
    expected_df = read_table(spark, data_dir, "training_runs").selectExpr(
        "run_id",
        f"explode({string_array_literal(artifacts.EXPECTED_FILES)}) AS file_name",
    )
    return expected_df.join(available_df, ["run_id", "file_name"], "left").selectExpr(
        "run_id",
        "file_name",
        "coalesce(writes, 0) AS writes",
        "writes IS NOT NULL AS available",
        f"CASE WHEN file_name IN {artifacts.JSON_FILES + artifacts.CSV_FILES} THEN readable IS TRUE END readable",
        "artifact_id",
        "written_at",
    )


def compliance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each past run's compliance report from its available artifacts and return the summaries.

    The full reports are written to ``compliance_reports``: summary, performance, drift, equity, explanation
    and oversight sections, plus the missing files and creation timestamp. No model is trained.
    """
    runs_df, artifacts_df = (
        read_table(spark, data_dir, name) for name in ("training_runs", "run_artifacts")
    )
    return publish_reports(
        runs_df, artifacts_df, resolve_output_dir(spark, output_dir)
    ).select("run_id", "summary.*")


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's key metrics and four health states, and write them to the ``run_health`` table."""
    health_df = run_health(_load_runs_with_artifacts(spark, data_dir, **PAGE_READERS))
    return save_table(health_df, f"{resolve_output_dir(spark, output_dir)}/run_health")


def dashboard_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's numeric performance metrics by machine type for the dashboard charts."""
    artifacts_df = sections.read_report_artifacts(
        read_table(spark, data_dir, "run_artifacts"), "fairness"
    )
    return artifacts_df.select("run_id", inline(sections.metrics_by_type())).selectExpr(
        "run_id",
        "machine_type",
        "try_cast(figures.sample_size AS bigint) AS sample_size",
        *(
            f"coalesce(figures.{field}, 0D) AS {name}"
            for field, name in TYPE_METRIC_FIELDS.items()
            if name in RATE_NAMES
        ),
    )


def explanation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of features and cases covered by each explainer in each run."""
    runs_df = _load_runs_with_artifacts(
        spark, data_dir, lime=READERS["lime"], shap=READERS["shap"]
    )
    return runs_df.select(
        "run_id", inline(array(sections.coverage("lime"), sections.coverage("shap")))
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's model metadata and the change from the plant's previous non-null accuracy."""
    runs_df = _load_runs_with_artifacts(
        spark,
        data_dir,
        metrics=json_reader(
            artifacts.METRICS_FILE,
            "accuracy double, train_size bigint, test_size bigint, dataset_size bigint",
        ),
        fairness=json_reader(
            artifacts.FAIRNESS_FILE,
            "overall_accuracy double, demographic_parity double, bias_detected boolean, timestamp string",
        ),
    ).select("run_id", "plant_id", "started_at", "metrics.*", "fairness.*")
    accuracy_df = runs_df.withColumn(
        "measured", expr("if(accuracy IS NULL, NULL, struct(run_id, accuracy))")
    )
    return (
        with_previous_value(
            accuracy_df, ["plant_id"], ["started_at", "run_id"], "measured"
        )
        .selectExpr(
            *runs_df.columns,
            "previous_measured.run_id AS previous_run_id",
            "accuracy - previous_measured.accuracy AS accuracy_change",
        )
        .withColumnRenamed("timestamp", "audited_text")
    )
