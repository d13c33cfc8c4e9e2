"""Helpers for reading input tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import DataStreamWriter

from wearlens.runtime import is_local, scratch_scope
from wearlens.sources.outputs import OutputTable
from wearlens.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, int], None]

ID_RANGES = 64

# Applied to each streaming query unless already set in the session config.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger interval and micro-batch size limits for a streaming query.

    If ``every`` is set, e.g. "30 seconds", the query runs until stopped; otherwise it exits after processing all
    available data. Each batch is limited to ``max_files`` files or, if that is unset, ``max_bytes`` bytes.
    If neither is set, a batch includes all available data.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int | None = 16 * 2**30


AVAILABLE_NOW = TriggerSettings()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerSettings
) -> DataFrame:
    """Read an input table as a stream, using its declared schema."""
    option, value = (
        ("maxFilesPerTrigger", pace.max_files)
        if pace.max_files
        else ("maxBytesPerTrigger", pace.max_bytes)
    )
    rate_limit = {option: value} if value else {}
    # A file source requires a directory or a glob. The braces form a glob that also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(pattern)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_streaming_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_path: str,
    pace: TriggerSettings,
    conf_defaults: Mapping[str, str] | None = None,
) -> None:
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    settings = {**_STATE_DEFAULTS, **(conf_defaults or {})}
    if is_local(spark):
        # Each shuffle partition has its own state store, so Spark's default of 200 only adds overhead in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A streaming query copies the session config when it starts.
    with _temporary_conf_defaults(spark, settings):
        query = writer.option("checkpointLocation", f"{table_path}_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream_df: DataFrame, path: str, pace: TriggerSettings) -> DataFrame:
    """Append a stream to a Parquet table through Spark's exactly-once file sink, and return the table."""
    _run_streaming_query(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", path),
        path,
        pace,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    changes_df: DataFrame,
    table: OutputTable,
    pace: TriggerSettings,
    on_batch: BatchHandler | None = None,
    conf_defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert a stream into a table, and return the table.

    New and changed rows are upserted as is, unless an ``on_batch`` handler is given. To be idempotent on replay,
    the handler must write under the batch ID and read prior state with ``before``. Its scratch tables are cleaned
    up after each batch. ``conf_defaults`` apply to this query unless already set in the session config.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            (on_batch or table.upsert)(batch_df, batch_id)

    writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_streaming_query(
        changes_df.sparkSession, writer, table.path, pace, conf_defaults
    )
    return table.read()


def reusing_batch(on_batch: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its micro-batch, so that repeated reads do not recompute the stateful operators."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            on_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


def prune_to_batch_id_ranges(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored rows to the ``reading_id`` ranges covered by the batch.

    IDs roughly increase with time, so Parquet statistics let a join with the batch skip most of the history. The
    batch's IDs are bucketed and each bucket gives a min/max range, so an old outlier ID only adds its own range.
    """
    id_col = col("reading_id")
    min_id, max_id = batch_df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return stored_df.limit(0)
    id_ranges = (
        batch_df.groupBy(floor(id_col / ((max_id - min_id) / ID_RANGES + 1)))
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    )
    return stored_df.filter(
        reduce(or_, (id_col.between(lower, upper) for _, lower, upper in id_ranges))
    )
