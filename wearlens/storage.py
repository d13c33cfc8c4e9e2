"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class ListedFile(NamedTuple):
    modified_ms: int
    name: str
    escaped_name: str
    """The URL-encoded file name, as it appears in Spark's ``_metadata`` column."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def write_parquet(frame: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, with the ``_SUCCESS`` marker that ``is_committed`` checks for."""
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)


def list_files(spark: SparkSession, path: str) -> Iterator[ListedFile]:
    """Yield a directory's non-hidden files, the file itself for a file path, or nothing if the path is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    for status in (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else ()
    ):
        file_path = status.getPath()
        if status.isFile() and not (name := file_path.getName()).startswith((".", "_")):
            yield ListedFile(
                status.getModificationTime(),
                name,
                file_path.toUri().getRawPath().rpartition("/")[2],
            )


def list_matching_names(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List the names in a directory that match a glob pattern, in descending order, using a single glob call."""
    filesystem, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(filesystem.globStatus(glob_path) or ())
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def list_committed_writes(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List the names of committed subdirectories that match a glob pattern, in descending order."""
    return (
        name
        for name in list_matching_names(spark, folder, pattern)
        if is_committed(spark, f"{folder}/{name}")
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``OSError`` if the target already exists or the rename fails."""
    filesystem, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
