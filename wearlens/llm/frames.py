"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from wearlens.errors import InputError
from wearlens.runtime import materialize, create_local_dataframe

# A word is a run of characters other than ASCII whitespace. ``bytes.split`` uses the same six delimiters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 4 << 20
MAX_CLASSES = 1_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SALTS_PER_PARTITION = 4
_ROW_GROUP_BYTES = 128 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_table(df: DataFrame, bytes_per_task: int = 1 << 20) -> DataFrame:
    """Rewrite a table as up to one file per core if it has fewer files and fits in one Parquet row group.

    A row group is read by a single task, however expensive its rows are to process. Larger tables are returned as is.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(
        size_bytes // bytes_per_task, df.sparkSession.sparkContext.defaultParallelism
    )
    if size_bytes > _ROW_GROUP_BYTES or num_partitions <= len(df.inputFiles()):
        return df
    return materialize(df.repartition(num_partitions))


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def utf8_bytes(column: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def unused_column_prefix(df: DataFrame, base_name: str) -> str:
    """Return a prefix for temporary columns that no existing column name starts with."""
    prefix = f"_{base_name}"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def with_computed_fields(
    df: DataFrame, expr: Column, compute: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Apply ``compute`` to ``expr`` as an Arrow UDF and add the resulting struct fields as columns.

    Only ``expr`` is sent to Python, and no shuffle is needed.
    """
    configure_arrow_batch_size(df.sparkSession)

    @arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        return compute(values)

    struct_col = unused_column_prefix(df, "annotation")
    return flatten_struct(df.withColumn(struct_col, compute_udf(expr)), struct_col)


def records(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def salted_join_groups(
    df: DataFrame, key: Column, salt_by: Column, groups_df: DataFrame, struct_col: str
) -> DataFrame:
    """Left-join each group's ``facts`` onto its rows as ``struct_col``, salting hot keys to avoid skew.

    ``groups_df`` is a materialized table with one row per ``key``, a ``members`` count and a ``facts`` struct.
    Hot keys are salted by ``salt_by``, and only those keys are broadcast. A key is hot if it has more than
    a quarter of an average partition's rows, so there are at most four hot keys per shuffle partition.
    The result retains its partitioning columns, ``<struct_col>_key`` and ``<struct_col>_salt``.
    """
    total_rows = groups_df.agg(F.sum("members")).first()[0] or 0
    rows_per_salt = (
        total_rows // (_SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    key_col = f"{struct_col}_key"
    salt_col = f"{struct_col}_salt"
    num_salts_col = f"{struct_col}_salts"
    sized_groups = groups_df.select(
        col("key").alias(key_col),
        ceil(col("members") / rows_per_salt).alias(num_salts_col),
        col("facts").alias(struct_col),
    )
    hot_keys = sized_groups.filter(col(num_salts_col) > 1).select(
        key_col, num_salts_col
    )
    salted_rows = (
        df.withColumn(key_col, key)
        .join(broadcast(hot_keys), key_col, "left")
        .withColumn(salt_col, pmod(xxhash64(salt_by), coalesce(num_salts_col, lit(1))))
    )
    salted_groups = sized_groups.withColumn(
        salt_col, explode(sequence(lit(0), col(num_salts_col) - 1))
    )
    return salted_rows.drop(num_salts_col).join(
        salted_groups.drop(num_salts_col).hint("merge"), [key_col, salt_col], "left"
    )


def row_key(doc_id: str, text: str) -> Column:
    """Build a non-null key that sorts by ID, nulls last, and distinguishes different texts with the same ID."""
    return struct(
        isnull(doc_id).alias("no_id"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def select_rows_by_key(
    df: DataFrame, key_expr: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row per matching key in the single-column ``keys_df``, deduplicating map-side before the shuffle."""
    key_col = unused_column_prefix(df, "identity")
    rank_col = unused_column_prefix(df, "turn")
    key_window = Window.partitionBy(key_col).orderBy(key_col)
    # Cast up front: an implicit cast in the join, even one that only changes nullability, causes a second shuffle.
    keyed = df.withColumn(key_col, key_expr.cast(keys_df.schema[0].dataType))
    ranked = keyed.withColumn(rank_col, row_number().over(key_window))
    return (
        ranked.filter(col(rank_col) == 1)
        .join(keys_df.toDF(key_col).hint("merge"), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def balanced_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` examples in seeded order, roughly balanced by ``label`` where class sizes allow.

    ``draw`` is a 64-bit hash of the example; examples with the same hash and label are deduplicated. Rows are
    filtered map-side, so only the sample is shuffled. The added ``rate`` column is the label's sampling fraction.
    """
    label_counts = examples.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(label_counts) > MAX_CLASSES:
        raise InputError(f"The examples have more than {MAX_CLASSES} different labels")
    rates, remaining = [], max_rows
    for i, (label, count) in enumerate(sorted(label_counts, key=lambda row: row[::-1])):
        quota = min(count, remaining / (len(label_counts) - i))
        rates.append((label, quota / count))
        remaining -= quota
    schema = f"label {dict(examples.dtypes)['label']}, rate double"
    sample_key = (col("draw") / 2.0**64 + 0.5) / col("rate")
    with_rates = examples.join(
        broadcast(create_local_dataframe(examples.sparkSession, rates, schema)), "label"
    )
    return (
        with_rates.filter(sample_key <= 1)
        .distinct()
        .orderBy(sample_key, "label")
        .limit(max_rows)
    )
