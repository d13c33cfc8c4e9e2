"""End-to-end pipelines: prepare, train, explain, detect drift and audit; build reports or predictions from CSVs."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wearlens import stages
from wearlens.domain import FEATURES
from wearlens.errors import InputError
from wearlens.functions.sensors import is_labelled, missing_feature_count, with_features
from wearlens.models.registry import ModelRegistry
from wearlens.models.scoring import score
from wearlens.models.training import STANDARD_FOREST, ForestSettings
from wearlens.operators.fairness import OVERALL_RATES
from wearlens.operators.features import impute_features
from wearlens.operators.split import TEST_SPLIT
from wearlens.reporting.compliance import publish_reports
from wearlens.reporting.document import render_report
from wearlens.runtime import map_concurrently, create_local_dataframe
from wearlens.sources import artifacts, sensor_files
from wearlens.sources.outputs import save_table
from wearlens.sources.run_folder import RunFolder

log = logging.getLogger(__name__)

REPORT_FILE = "compliance_report.md"
STAGE_SCHEMA = "stage string, stage_no int, critical boolean, status string, output_rows bigint, artifact_path string"


class _OptionalStage(NamedTuple):
    name: str
    artifact: str
    work: Callable[[], DataFrame]
    write_empty: Callable[[], None]

    def attempt(self) -> tuple[str, int]:
        """Run the stage and return its status and row count. On failure, an empty artifact replaces any stale one."""
        try:
            return "ok", self.work().count()
        except Exception:
            log.exception("Stage %s failed; the run goes on without it", self.name)
            self.write_empty()
            return "failed", 0


def train_and_audit(
    df: DataFrame,
    run: RunFolder,
    drift_cols: Sequence[str] = FEATURES,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Run all stages on the readings, testing ``drift_cols`` for drift. Return one status row per stage.

    Preparation and training are critical and raise on failure. The other four stages depend only on those two,
    so they run concurrently. If one fails, the failure is recorded and an empty artifact is written.
    """
    features = stages.build_validated_features(df, [TEST_SPLIT])
    stages.prepare(features, run)
    forest = stages.train(features, run, settings).forest

    def run_lime() -> DataFrame:
        return stages.explain_cases_by_surrogate(features, forest, run)

    def run_shap() -> DataFrame:
        stages.rank_features_by_shapley(features, forest, run)
        return stages.explain_cases_by_shapley(features, forest, run)

    def run_drift_detection() -> DataFrame:
        return stages.compare_train_and_test(features.split, run, drift_cols)

    def run_fairness_audit() -> DataFrame:
        return stages.audit_fairness(score(features.labelled, forest), run).by_type

    optional_stages = [
        _OptionalStage("lime", artifacts.LIME_FILE, run_lime, run.write_lime),
        _OptionalStage("shap", artifacts.SHAP_FILE, run_shap, run.write_shap),
        _OptionalStage(
            "drift", artifacts.DRIFT_FILE, run_drift_detection, run.write_drift
        ),
        _OptionalStage(
            "fairness", artifacts.FAIRNESS_FILE, run_fairness_audit, run.write_fairness
        ),
    ]
    results = map_concurrently(run.spark, _OptionalStage.attempt, optional_stages)
    rows = [
        (
            "prepare",
            1,
            True,
            "ok",
            features.profile.readings,
            run.path(stages.FEATURE_TABLE),
        ),
        ("train", 2, True, "ok", features.holdout.test_size, run.models.current_path),
    ]
    for stage, result in zip(optional_stages, results):
        rows.append(
            (stage.name, len(rows) + 1, False, *result, run.path(stage.artifact))
        )
    return create_local_dataframe(run.spark, rows, STAGE_SCHEMA)


def write_compliance_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """Build the compliance report from the artifacts in ``run_dir`` and write it there as a table and Markdown."""
    run_df = spark.range(1, 2).toDF("run_id")
    reports_df = publish_reports(
        run_df, artifacts.read_run_folder(spark, run_dir, run_id=1), run_dir
    )
    RunFolder(spark, run_dir).write_text(REPORT_FILE, render_report(reports_df.first()))
    return reports_df


def run_from_files(
    validated_df: DataFrame, run: RunFolder, settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Ingest validated sensor file lines, run all stages on the labelled ones, and return the report metrics.

    Files may lack reading ids, so each line is treated as a separate sample, keyed by file id and line number.
    """
    line_id = expr("CAST(file_id AS decimal(20)) * 1000000000000000 + line_no")
    lines_df = sensor_files.write_ingest_tables(validated_df, run.folder)
    if lines_df.isEmpty():
        raise InputError(
            "; ".join(
                [
                    "No sensor line could be loaded",
                    *sensor_files.describe_rejections(validated_df),
                ]
            )
        )
    train_and_audit(
        lines_df.filter(is_labelled()).withColumn("reading_id", line_id),
        run,
        settings=settings,
    )
    return write_compliance_report(run.spark, run.folder).selectExpr(
        *(
            f"performance.{name}"
            for name in ("dataset_size", "train_size", "test_size")
        ),
        "performance.accuracy AS test_accuracy",
        *(
            f"equity.{name}"
            for name in (*OVERALL_RATES, "demographic_parity", "bias_detected")
        ),
        "int(coalesce(drift.status.monitored, 0)) AS monitored_features",
        "int(coalesce(drift.status.drifted, 0)) AS drifted_features",
        "summary.explainability",
    )


def predict_lines(
    model_dir: str, validated_df: DataFrame, output_dir: str
) -> DataFrame:
    """Score validated sensor file lines with the model saved in ``model_dir`` and write ``file_predictions``.

    Missing features are imputed with the model's saved fill values, so each score is independent of other lines.
    Rejected input is written to ``prediction_quarantine``.
    """
    forest, fill_values = ModelRegistry(
        validated_df.sparkSession, model_dir
    ).load_model()
    if not fill_values:
        raise InputError(f"The model in {model_dir} was saved without fill values")
    sensor_files.save_quarantine(validated_df, f"{output_dir}/prediction_quarantine")
    features_df = with_features(sensor_files.loaded_lines(validated_df)).withColumn(
        "filled_features", missing_feature_count()
    )
    predictions_df = score(
        impute_features(features_df, fill_values), forest
    ).selectExpr(
        *("file_id", "line_no", "reading_id", "machine_id", "ts"),
        f"bigint({forest.model_id}) AS model_id",
        *("filled_features", "failure_prob", "predicted"),
    )
    return save_table(predictions_df, f"{output_dir}/file_predictions")
