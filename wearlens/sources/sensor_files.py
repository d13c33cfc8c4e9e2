"""Ingest sensor CSV exports: validate files, load valid lines and quarantine the rest.

Files have one record per line. Lines are parsed and validated once into a materialized table. It has one row per
data line, with its typed values or rejection ``reason``, and one row with ``line_no`` 0 for each file rejected as
a whole. The loaded table, the quarantine table and the ingest summary are all derived from it.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    when,
)

from wearlens.domain import LABEL
from wearlens.functions import csv_text
from wearlens.functions.labels import size_tier
from wearlens.runtime import materialize, run_concurrently
from wearlens.sources.outputs import save_table

log = logging.getLogger(__name__)

# Export columns as (name in the loaded table, CSV header, SQL type).
OPTIONAL_COLUMNS = (
    ("reading_id", "Reading ID", "bigint"),
    ("machine_id", "Machine ID", "bigint"),
    ("ts", "Timestamp", "timestamp_ntz"),
)
REQUIRED_COLUMNS = (
    ("machine_type", "Type", "string"),
    ("air_temp_k", "Air temperature [K]", "double"),
    ("process_temp_k", "Process temperature [K]", "double"),
    ("rpm", "Rotational speed [rpm]", "bigint"),
    ("torque_nm", "Torque [Nm]", "double"),
    ("tool_wear_min", "Tool wear [min]", "bigint"),
    ("machine_failure", "Machine failure", "int"),
    ("twf", "TWF", "int"),
    ("hdf", "HDF", "int"),
    ("pwf", "PWF", "int"),
    ("osf", "OSF", "int"),
    ("rnf", "RNF", "int"),
)
EXPORT_COLUMNS = OPTIONAL_COLUMNS + REQUIRED_COLUMNS

# Strings that exporters use for missing values.
NULL_MARKERS = ("NA", "N/A", "NaN", "null")

LOADED_SCHEMA = "file_id bigint, line_no int, " + ", ".join(
    f"{name} {dtype}" for name, _, dtype in EXPORT_COLUMNS
)
QUARANTINE_SCHEMA = """file_id bigint, line_no int, file_name string, reason string, missing_columns array<string>,
                       rejected_lines bigint, line_text string"""
INGEST_SUMMARY_SCHEMA = """file_id bigint, status string, loaded_lines bigint, rejected_lines bigint, failures bigint,
                   first_ts timestamp_ntz, last_ts timestamp_ntz"""

# File metadata that ``validate_lines`` requires on each line.
FILE_METADATA_COLUMNS = (
    "file_id",
    "file_name",
    "status",
    "missing_columns",
    "data_lines",
    "width",
    "places",
)

# Split large files into chunks of this many lines so they can be parsed in parallel.
LINES_PER_PIECE = 2000
# Parsing costs several times as much as reading, so each split of a large input is parsed by this many tasks.
TASKS_PER_SPLIT = 4


def with_file_layout(files: DataFrame) -> DataFrame:
    """Add each file's load status and column positions, derived from ``lost``, ``first_line`` and ``data_lines``."""
    header = col("header")
    required = lit([csv_name for _, csv_name, _ in REQUIRED_COLUMNS])
    status = """CASE WHEN lost THEN 'not_found' WHEN data_lines = 0 THEN 'empty'
                     WHEN size(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END"""
    return (
        files.withColumn(
            "header", coalesce(csv_text.fields(col("first_line")), array())
        )
        .withColumns(
            {
                "missing_columns": array_except(required, header),
                "width": size(header),
                "places": array(
                    *(
                        csv_text.header_index(header, csv_name)
                        for _, csv_name, _ in EXPORT_COLUMNS
                    )
                ),
            }
        )
        .withColumn("status", expr(status))
    )


def _inspect_files(files: DataFrame) -> DataFrame:
    with_lines = files.withColumns(
        {"lost": isnull("body"), "lines": csv_text.lines(col("body"))}
    )
    file_stats = with_lines.selectExpr(
        "*",
        "get(lines, 0) AS first_line",
        "greatest(size(lines) - 1, 0L) AS data_lines",
    )
    return with_file_layout(file_stats)


def check_files(files: DataFrame) -> DataFrame:
    """Return each file's status, missing columns, data line count and size tier, based on its ``body``."""
    return _inspect_files(files).select(
        "file_id",
        "status",
        "missing_columns",
        "data_lines",
        size_tier(col("data_lines")).alias("size_tier"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate rows of ``line_no``, ``text`` and ``FILE_METADATA_COLUMNS``. Unparsable values become null."""
    text = col("text")
    reason = (
        when(col("line_no") == 0, col("status"))
        .when(csv_text.has_unclosed_quote(text), "unclosed_quote")
        .when(size("fields") > col("width"), "too_many_fields")
    )
    typed_columns = {
        name: csv_text.cast_field(col(name), dtype) for name, _, dtype in EXPORT_COLUMNS
    }
    typed_columns["machine_type"] = when(
        ~col("machine_type").isin(*NULL_MARKERS), typed_columns["machine_type"]
    )
    return materialize(
        lines.withColumn("fields", csv_text.fields(text))
        .withColumn("reason", reason)
        .selectExpr(
            *("file_id", "line_no", "file_name", "reason", "missing_columns"),
            "if(line_no = 0, data_lines, bigint(reason IS NOT NULL)) AS rejected_lines",
            "if(reason IS NULL, NULL, text) AS line_text",
            *(
                f"get(fields, places[{index}]) AS {name}"
                for index, (name, _, _) in enumerate(EXPORT_COLUMNS)
            ),
        )
        .withColumns(typed_columns)
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Return one row per chunk of data lines (``piece``), with ``FILE_METADATA_COLUMNS``.

    A rejected file produces a single chunk containing one null line.
    """
    starts_sql = f"sequence(2, size(lines), {LINES_PER_PIECE})"
    chunks_sql = (
        f"transform({starts_sql}, start -> slice(lines, start, {LINES_PER_PIECE}))"
    )
    chunks = _inspect_files(files).selectExpr(
        *FILE_METADATA_COLUMNS,
        f"posexplode(if(status = 'ok', {chunks_sql}, array(array(NULL)))) AS (piece_no, piece)",
    )
    num_splits = files.rdd.getNumPartitions()
    # Spark's size-based partitioning suits small inputs. On large inputs it yields just over one task per core,
    # so the stage waits on the few tasks in the last wave.
    if num_splits <= files.sparkSession.sparkContext.defaultParallelism // 2:
        return chunks.repartition("file_id", "piece_no")
    return chunks.repartition(TASKS_PER_SPLIT * num_splits, "file_id", "piece_no")


def validate_files(files: DataFrame) -> DataFrame:
    """Parse and validate the lines of each file, given its ``file_id``, ``file_name`` and ``body``."""
    line_no = (
        f"if(status = 'ok', piece_no * {LINES_PER_PIECE} + place + 1, 0) AS line_no"
    )
    lines = _split_into_chunks(files).selectExpr(
        *FILE_METADATA_COLUMNS, "piece_no", "posexplode(piece) AS (place, text)"
    )
    return validate_lines(lines.selectExpr(*FILE_METADATA_COLUMNS, line_no, "text"))


def loaded_lines(judged: DataFrame) -> DataFrame:
    """Return the well-formed data lines from files that passed validation."""
    return judged.filter("reason IS NULL").select(
        "file_id", "line_no", *(name for name, _, _ in EXPORT_COLUMNS)
    )


def get_quarantine_records(judged: DataFrame) -> DataFrame:
    """Return the records that ``loaded_lines`` excludes: malformed lines with their raw text, and rejected files."""
    return judged.filter("reason IS NOT NULL").drop(
        *(name for name, _, _ in EXPORT_COLUMNS)
    )


def summarize_ingest(judged: DataFrame) -> DataFrame:
    """Summarize each file's status, loaded and rejected line counts, machine failures and time range."""
    loaded_filter = "FILTER (WHERE reason IS NULL)"
    return judged.groupBy("file_id").agg(
        expr("coalesce(max(reason) FILTER (WHERE line_no = 0), 'ok') AS status"),
        expr(f"count(*) {loaded_filter} AS loaded_lines"),
        expr("sum(rejected_lines) AS rejected_lines"),
        expr(f"count_if({LABEL} = 1) {loaded_filter} AS failures"),
        expr(f"min(ts) {loaded_filter} AS first_ts"),
        expr(f"max(ts) {loaded_filter} AS last_ts"),
    )


def describe_rejections(judged: DataFrame) -> list[str]:
    """Return one message per rejection cause.

    The collected result is bounded because the twelve required columns can be missing in a limited number of ways.
    """
    causes = (
        judged.filter("reason IS NOT NULL")
        .groupBy(expr("line_no > 0"), "reason", "missing_columns")
        .count()
    )
    return [
        f"{count} {'line' if is_line else 'file'}(s) refused as {reason}"
        + (f": {', '.join(missing_columns)}" if reason == "missing_columns" else "")
        for is_line, reason, missing_columns, count in sorted(causes.collect())
    ]


def log_rejections(judged: DataFrame) -> None:
    for message in describe_rejections(judged):
        log.warning("%s", message)


def save_quarantine(judged: DataFrame, path: str) -> DataFrame:
    """Write rejected records to the quarantine table and log the rejection reasons."""
    rejected = save_table(get_quarantine_records(judged), path)
    log_rejections(rejected)
    return rejected


def write_ingest_tables(judged: DataFrame, folder: str) -> DataFrame:
    """Write the ``loaded_lines`` and ``quarantine`` tables to ``folder`` and return the loaded lines."""
    loaded, _ = run_concurrently(
        judged.sparkSession,
        lambda: save_table(loaded_lines(judged), f"{folder}/loaded_lines"),
        lambda: save_quarantine(judged, f"{folder}/quarantine"),
    )
    return loaded
