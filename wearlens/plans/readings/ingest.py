"""Jobs that validate, load and upsert incoming sensor CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from wearlens.operators import merge
from wearlens.runtime import resolve_output_dir, run_concurrently
from wearlens.sources import sensor_files
from wearlens.sources.outputs import OutputTable
from wearlens.sources.tables import read_table


def validate_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming file's content, required columns and size before loading.

    ``status`` is 'not_found', 'empty', 'missing_columns' or 'ok'. Invalid files are reported as rows and never raise.
    """
    return sensor_files.check_files(read_table(spark, data_dir, "sensor_files"))


def load_sensor_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming files with varying headers into one typed table, with one row per data line.

    Writes ``loaded_lines``, and ``quarantine`` with the reason for every rejected file and malformed line.
    """
    validated_lines = sensor_files.validate_files(
        read_table(spark, data_dir, "sensor_files")
    )
    return sensor_files.write_ingest_tables(
        validated_lines, resolve_output_dir(spark, output_dir)
    )


def sensor_file_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every rejected file and malformed line with its rejection reason, and write ``quarantine``.

    A rejected file produces one row with ``line_no`` 0 and its missing columns. A malformed line includes its raw text.
    """
    validated_lines = sensor_files.validate_files(
        read_table(spark, data_dir, "sensor_files")
    )
    return sensor_files.save_quarantine(
        validated_lines, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )


def upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming files into the stored readings, so that corrected readings replace their older values.

    The ``readings`` table is initialized from the stored readings. Each row tracks the source line that last updated
    it, and only a later line can overwrite it, so the upsert is idempotent and order-independent. Lines without a
    reading ID are written to ``merge_quarantine``, along with rejected files and malformed lines.
    """
    output_path = resolve_output_dir(spark, output_dir)
    initial_readings = merge.build_initial_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    target = OutputTable(
        spark, f"{output_path}/readings", initial_readings.schema, keys=["reading_id"]
    )
    validated_lines, current_readings = run_concurrently(
        spark,
        lambda: sensor_files.validate_files(
            read_table(spark, data_dir, "sensor_files")
        ),
        lambda: target.read() if target.exists() else target.replace(initial_readings),
    )
    loaded_lines = sensor_files.loaded_lines(validated_lines)
    lines_without_id = validated_lines.filter(
        "reason IS NULL AND reading_id IS NULL"
    ).withColumns(
        {
            "reason": lit("no_reading_id"),
            "rejected_lines": lit(1),
            "line_text": to_json(struct(*loaded_lines.columns)),
        }
    )
    run_concurrently(
        spark,
        lambda: sensor_files.save_quarantine(
            validated_lines.union(lines_without_id), f"{output_path}/merge_quarantine"
        ),
        lambda: target.upsert(
            merge.build_reading_upserts(current_readings, loaded_lines)
        ),
    )
    return target.read().drop("line_no")
