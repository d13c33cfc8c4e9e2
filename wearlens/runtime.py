"""Spark session setup, the shared checkpoint directory, and lineage truncation that tolerates executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearlens import storage

MAX_CONCURRENT_JOBS = 4

# Scratch directories to delete when the innermost ``scratch_scope`` exits.
_scoped_scratch: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Reference count: one session entry per active ``releasing_shuffles`` block that manages the cleanup setting.
_releasing_sessions: list[SparkSession] = []
_releasing_lock = threading.Lock()

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run or micro-batch has more stages than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session() -> SparkSession:
    """Build the CLI's Spark session. Master, memory and checkpoint directory come from the cluster config."""
    return (
        SparkSession.builder.appName("wearlens")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wearlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. DataFrames that read them must not be used afterwards."""
    scratch_paths: list[str] = []
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in scratch_paths:
            filesystem, hadoop_path = storage.resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query finishes, instead of waiting for JVM garbage collection.

    The setting is session-scoped, so it stays enabled until the last concurrent block exits. A value already set
    explicitly on the session is not overridden.
    """
    with _releasing_lock:
        if (
            manages_setting := spark in _releasing_sessions
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            _releasing_sessions.append(spark)
    try:
        yield
    finally:
        if manages_setting:
            with _releasing_lock:
                _releasing_sessions.remove(spark)
                if spark not in _releasing_sessions:
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def write_scratch(spark: SparkSession, write: Callable[[str], None]) -> str:
    """Call ``write`` with a new scratch path, which is deleted on scope exit, or on application exit if unscoped."""
    path = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    write(path)
    filesystem, hadoop_path = storage.resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    if (scratch_paths := _scoped_scratch.get()) is not None:
        scratch_paths.append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage with a scratch Parquet table. Best when downstream reads benefit from column pruning."""
    spark = df.sparkSession
    path = write_scratch(spark, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Best for small results or to preserve partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Spark task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores for expensive per-row work, unless there is at least one input file per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently and return their results in the order of ``items``."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
