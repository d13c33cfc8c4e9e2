"""Streaming jobs for file ingestion and feature derivation."""

from pyspark.sql import DataFrame, SparkSession

from wearlens.domain import FEATURES
from wearlens.functions.sensors import missing_feature_count, with_features
from wearlens.runtime import resolve_output_dir, run_concurrently
from wearlens.sources import sensor_files
from wearlens.sources.outputs import OutputTable
from wearlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    append_stream,
    upsert_stream,
    stream_table,
)


def stream_load_sensor_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest sensor files as they arrive, and record a per-file summary of loaded and rejected data.

    Appends to the tables ``arrived_lines``, ``arrival_quarantine`` and ``file_ledger``, and returns ``file_ledger``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    loaded_table = OutputTable(
        spark, f"{output_root}/arrived_lines", sensor_files.LOADED_SCHEMA
    )
    quarantine_table = OutputTable(
        spark, f"{output_root}/arrival_quarantine", sensor_files.QUARANTINE_SCHEMA
    )
    summary_table = OutputTable(
        spark, f"{output_root}/file_ledger", sensor_files.INGEST_SUMMARY_SCHEMA
    )

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        validated = sensor_files.validate_files(files_df)
        run_concurrently(
            spark,
            lambda: loaded_table.append(sensor_files.loaded_lines(validated), batch_id),
            lambda: sensor_files.log_rejections(
                quarantine_table.append(
                    sensor_files.get_quarantine_records(validated), batch_id
                )
            ),
        )
        summary_table.append(sensor_files.summarize_ingest(validated), batch_id)

    return upsert_stream(
        stream_table(spark, data_dir, "sensor_files", pace),
        summary_table,
        pace,
        ingest_batch,
    )


def stream_derive_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new reading's unimputed features to ``reading_features``, deduplicated by ``reading_id``."""
    readings_df = stream_table(spark, data_dir, "sensor_readings", pace)
    features_df = with_features(readings_df).select(
        "reading_id",
        "machine_id",
        "ts",
        *FEATURES,
        missing_feature_count().alias("missing_features"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/reading_features"
    return append_stream(features_df.dropDuplicates(["reading_id"]), path, pace)
