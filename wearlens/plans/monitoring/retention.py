"""Archival of training data and run artifacts for their retention period."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, octet_length

from wearlens.functions.columns import period_start, retain_until
from wearlens.runtime import map_concurrently, resolve_output_dir
from wearlens.sources.outputs import OutputTable, save_table
from wearlens.sources.tables import read_table

# Table name -> (ID column, timestamp column, whether the source can contain duplicates).
ARCHIVED_TABLES = {
    "sensor_readings": ("reading_id", "received_at", True),
    "run_artifacts": ("artifact_id", "written_at", False),
}


def _build_manifest(
    table_name: str, archived: DataFrame, id_col: str, timestamp_col: str
) -> DataFrame:
    null_count = sum(isnull(column).cast("long") for column in archived.columns)
    byte_lengths = [
        coalesce(octet_length(column), lit(0))
        for column, dtype in archived.dtypes
        if dtype == "string"
    ]
    return archived.groupBy(
        lit(table_name).alias("source_table"), period_start(timestamp_col, "month")
    ).agg(
        count("*").alias("records"),
        F.min(id_col).alias("min_id"),
        F.max(id_col).alias("max_id"),
        F.sum(null_count).alias("null_values"),
        F.sum(sum(byte_lengths, lit(0).cast("long"))).alias("text_bytes"),
        retain_until(f"max({timestamp_col})"),
    )


def retention_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every reading and artifact version unchanged, and return the manifest for auditors.

    Appends only new records to ``archived_sensor_readings`` and ``archived_run_artifacts``, so records survive source
    deletion and reruns or restarts are idempotent. The ``archive_manifest`` table is computed by reading the archive
    back. It holds the record count, ID range, two control totals and retention end date per table and month.
    """
    output_path = resolve_output_dir(spark, output_dir)

    def archive_table(table_name: str) -> DataFrame:
        (id_col, timestamp_col, may_have_duplicates), source = ARCHIVED_TABLES[
            table_name
        ], read_table(spark, data_dir, table_name)
        target = OutputTable(
            spark, f"{output_path}/archived_{table_name}", source.schema
        )
        records = source.dropDuplicates([id_col]) if may_have_duplicates else source
        target.append(records.join(target.read(), id_col, "left_anti"))
        return _build_manifest(table_name, target.read(), id_col, timestamp_col)

    manifest = reduce(
        DataFrame.union, map_concurrently(spark, archive_table, ARCHIVED_TABLES)
    )
    return save_table(manifest, f"{output_path}/archive_manifest")
