"""Read sensor CSV exports from a folder. Each row holds at most one line, so files can be of any size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
)

from wearlens import storage
from wearlens.errors import InputError
from wearlens.runtime import materialize, create_local_dataframe
from wearlens.sources.sensor_files import (
    FILE_METADATA_COLUMNS,
    validate_lines,
    with_file_layout,
)


def _list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files separately from reading their lines, because Spark's readers skip zero-byte files."""
    exports = [
        file
        for file in storage.list_files(spark, folder)
        if file.name.lower().endswith(".csv")
    ]
    if not exports:
        raise InputError(f"No sensor files at {folder}")
    rows = [
        (file_id, file.name, file.escaped_name)
        for file_id, file in enumerate(sorted(exports), start=1)
    ]
    return create_local_dataframe(
        spark, rows, "file_id bigint, file_name string, escaped_name string"
    )


def validate_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the lines of a folder's ``*.csv`` files, or of a single CSV file. File IDs follow arrival order.

    Large files are read in blocks by multiple tasks. Lines are materialized with their row IDs because a second
    scan might use different block boundaries. Per-block line counts and per-file headers then form a block index,
    which gives every line its line number and file layout.
    """
    files = _list_export_files(spark, folder)
    lines = materialize(
        spark.read.text(folder, lineSep="\n", pathGlobFilter="*.[cC][sS][vV]")
        .selectExpr(
            "_metadata.file_name AS escaped_name",
            "_metadata.file_block_start AS block",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
        )
        .filter("text != ''")
        .withColumn("place", monotonically_increasing_id())
    )
    blocks = materialize(
        lines.groupBy("escaped_name", "block").agg(
            count("*").alias("size"),
            F.min("place").alias("first_place"),
            min_by("text", "place").alias("first_line"),
        )
    )
    file_stats = blocks.groupBy("escaped_name").agg(
        min_by("first_line", "block").alias("first_line"),
        (F.sum("size") - 1).alias("data_lines"),
    )
    metadata = (
        files.join(file_stats, "escaped_name", "left")
        .fillna(0, "data_lines")
        .withColumn("lost", lit(False))
    )
    layouts = with_file_layout(metadata).select("escaped_name", *FILE_METADATA_COLUMNS)

    preceding_lines = F.sum("size").over(
        Window.partitionBy("escaped_name").orderBy("block")
    ) - col("size")
    offsets = blocks.select(
        "escaped_name", "block", (preceding_lines - col("first_place")).alias("shift")
    )
    block_index = materialize(
        offsets.join(layouts.filter("status = 'ok'"), "escaped_name")
    )
    numbered = lines.join(block_index, ["escaped_name", "block"]).withColumn(
        "line_no", expr("int(place + shift)")
    )
    rejected = layouts.filter("status != 'ok'").selectExpr(
        *FILE_METADATA_COLUMNS, "0 AS line_no", "string(NULL) AS text"
    )
    return validate_lines(
        numbered.filter("line_no > 0").select(*rejected.columns).union(rejected)
    )
