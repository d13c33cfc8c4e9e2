"""Versioned Parquet output tables that support overwrite, append and upsert without deleting files.

Every write goes to a new versioned subfolder and becomes visible once Spark commits it, so a job that fails
mid-write leaves the table unchanged. Streams version their writes by micro-batch, and a retry of a version
supersedes the earlier attempt, so replaying a batch is idempotent.
"""

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from wearlens import storage
from wearlens.errors import InputError
from wearlens.runtime import create_local_dataframe

# Compact after this many commits to keep reads cheap.
COMPACT_AFTER = 16


class _Commit(NamedTuple):
    version: int
    path: str


def _list_active_commits(
    spark: SparkSession, path: str, before: int | None = None
) -> list[_Commit]:
    """List the commits that make up the table, oldest first, using each version's latest successful attempt.

    A ``whole`` commit supersedes all earlier commits. A ``since<n>`` commit supersedes those from version n onward.
    """
    commits = []
    for name in storage.list_matching_names(spark, path, "v*-*-*"):
        version, _, kind = name[1:].split("-")
        if (before is None or int(version) < before) and storage.is_committed(
            spark, f"{path}/{name}"
        ):
            commits.append(_Commit(int(version), f"{path}/{name}"))
            if kind == "whole":
                break
            before = int(version if kind == "changes" else kind.removeprefix("since"))
    return commits[::-1]


class OutputTable:
    """A single-writer table at ``path``. Supports upserts if ``keys`` is set, and appends otherwise.

    For an append-only table that later batches query, set ``sorted_by`` to the lookup column. Compaction then
    sorts by that column, so lookups can skip most files using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.sorted_by = sorted_by
        self._stamped = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_version", "long")
        )

    def exists(self) -> bool:
        return bool(_list_active_commits(self.spark, self.path))

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = storage.list_committed_writes(self.spark, self.path, "v*-*-*")
        return next((int(name[1:].partition("-")[0]) for name in names), -1)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._scan([self._write(df, self._checked(None), "whole")])

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return the appended rows read back from storage."""
        version = self._checked(version)
        commit = self._write(
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df,
            version,
            "changes",
        )
        if self.sorted_by and (version + 1) % COMPACT_AFTER == 0:
            self._compact_latest(version)
        return self._scan([commit])

    def _compact_latest(self, version: int) -> None:
        """Compact the last 16 versions, or 256 at every 256th version and so on, to limit write amplification."""
        span = COMPACT_AFTER
        while (version + 1) % (span * COMPACT_AFTER) == 0:
            span *= COMPACT_AFTER
        min_version = version + 1 - span
        df = self._since(min_version).repartitionByRange(
            self.sorted_by, xxhash64(*self.schema.names)
        )
        self._store(
            df.sortWithinPartitions(self.sorted_by), version, f"since{min_version}"
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. Each key may occur only once."""
        version = self._checked(version)
        prior_commits = _list_active_commits(self.spark, self.path, before=version)
        if not prior_commits:
            self._write(df, version, "whole")
            return
        self._write(df, version, "changes", removed)
        if len(prior_commits) >= COMPACT_AFTER:
            self._write(self.read(), version, "whole")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given version."""
        commits = _list_active_commits(self.spark, self.path, before)
        if not self.keys or len(commits) <= 1:
            return self._scan(commits)
        changes = self._scan(commits[1:], self._stamped)
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        upserted = changes.withColumn("_age", recency_rank).filter(
            "_age = 1 AND NOT _removed"
        )
        unchanged = self._scan(commits[:1]).join(changes, self.keys, "left_anti")
        return unchanged.select(*self.schema.names).union(
            upserted.select(*self.schema.names)
        )

    def appended_since(self, min_version: int) -> DataFrame:
        """Return the rows appended at or after ``min_version``."""
        return self._since(min_version).select(*self.schema.names)

    def _since(self, min_version: int) -> DataFrame:
        commits = [
            commit
            for commit in _list_active_commits(self.spark, self.path)
            if commit.version >= min_version
        ]
        return self._scan(commits, self._stamped).filter(col("_version") >= min_version)

    def _scan(
        self, writes: Sequence[_Commit], schema: StructType | None = None
    ) -> DataFrame:
        if not writes:
            return create_local_dataframe(self.spark, [], schema or self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(
            *(commit.path for commit in writes)
        )

    def _checked(self, version: int | None) -> int:
        """Return ``version``, defaulting to the next one. Raise if a later commit exists that would shadow it."""
        latest = self.last_version()
        if version is not None and version < latest:
            raise InputError(
                f"{self.path} is already at write {latest}, so write {version} must be of another job"
            )
        return latest + 1 if version is None else version

    def _write(
        self, df: DataFrame, version: int, kind: str, removed: DataFrame | None = None
    ) -> _Commit:
        changes = df.selectExpr(*self.schema.names, "false AS _removed")
        if removed is not None:
            tombstones = removed.selectExpr(*self.keys, "true AS _removed")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._store(
            changes.withColumn("_version", lit(version).cast("long")), version, kind
        )

    def _store(self, versioned_df: DataFrame, version: int, kind: str) -> _Commit:
        folder = f"{self.path}/v{version:010d}-{time.time_ns()}-{kind}"
        storage.write_parquet(
            versioned_df.withMetadata("_version", {"keys": self.keys}), folder
        )
        return _Commit(version, folder)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the output table at ``path`` with ``df`` and return the rows read back from storage."""
    return OutputTable(df.sparkSession, path, df.schema).replace(df)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of any table written by this package, taking the schema and keys from its files."""
    if storage.exists(spark, f"{path}/_spark_metadata"):
        return spark.read.parquet(path)
    commits = _list_active_commits(spark, path)
    if not commits:
        raise InputError(f"No output table at {path}")
    *data_fields, _, version_field = spark.read.parquet(commits[-1].path).schema
    return OutputTable(
        spark, path, StructType(data_fields), version_field.metadata["keys"]
    ).read()
