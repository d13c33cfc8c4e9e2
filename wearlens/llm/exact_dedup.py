"""Exact deduplication by full-text comparison in Patricia tries.

Texts are partitioned by length and content hash. Each partition inserts them into a trie whose terminal nodes
track the duplicate count and the smallest id. A trie that exceeds its memory budget spills whole subtrees to a
table in shared storage, which the next pass repartitions. The same trie serves as a map-side combiner, so a text
with millions of duplicates is shuffled about once per task.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    least,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearlens.llm.frames import (
    BATCH_BYTES,
    salted_join_groups,
    select_rows_by_key,
    get_shuffle_partitions,
    unused_column_prefix,
    text_or_empty,
    flatten_struct,
    configure_arrow_batch_size,
)
from wearlens.llm.patricia import NODE_BYTES, Entry, PatriciaTrie
from wearlens.runtime import materialize

TRIE_BYTES = 96 << 20

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalise_whitespace(text_col: str) -> Column:
    """Collapse each run of whitespace to a single space and cast to binary. Null is treated as empty."""
    return regexp_replace(text_or_empty(text_col), _IRREGULAR_WHITESPACE, " ").cast(
        "binary"
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        yield from map(Entry, *(batch[name].to_pylist() for name in Entry._fields))


def _write(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of bounded size, estimated from each row's leading bytes field."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[0]) + 100
        if buffer_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _fold(entries: Iterator[Entry], trie_bytes: int) -> Iterator[Entry]:
    trie = PatriciaTrie()
    for entry in entries:
        trie.insert(*entry)
        if trie.size > trie_bytes:
            yield from trie
            trie = PatriciaTrie()
    yield from trie


def _deduplicate_or_spill(entries: Iterator[Entry], trie_bytes: int) -> Iterator[tuple]:
    """Yield spilled entries flagged False, then deduplicated entries flagged True with the text's SHA-256 as key."""
    trie = PatriciaTrie()
    for entry in entries:
        if not trie.insert(*entry):
            yield *entry, False
        elif trie.size > trie_bytes:
            yield from ((*spilled, False) for spilled in trie.spill())
    for key, keep_id, group_size in trie:
        yield hashlib.sha256(key).digest(), keep_id, group_size, True


def _map_trie_entries(
    entries: DataFrame, partition_fn: partial, extra_fields_ddl: str = ""
) -> DataFrame:
    schema = StructType.fromDDL(entries.schema.toNullable().toDDL() + extra_fields_ddl)
    arrow_schema = to_arrow_schema(schema)
    return entries.mapInArrow(
        lambda batches: _write(partition_fn(_read(batches)), arrow_schema), schema
    )


def build_duplicate_groups(
    df: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Materialize ``text_sha256``, ``keep_id`` (the smallest id) and ``group_size`` per distinct normalised text."""
    configure_arrow_batch_size(df.sparkSession)
    entries_df = df.select(
        normalise_whitespace(text_col).alias("key"),
        col(id_col).alias("owner"),
        lit(1).cast("long").alias("copies"),
    )
    entries_df = _map_trie_entries(entries_df, partial(_fold, trie_bytes=trie_bytes))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    pass_results = []
    while num_partitions:
        partitioned_df = entries_df.repartition(
            num_partitions, length("key"), xxhash64(lit(len(pass_results)), "key")
        )
        result_df = materialize(
            _map_trie_entries(
                partitioned_df,
                partial(_deduplicate_or_spill, trie_bytes=trie_bytes),
                ", settled boolean",
            )
        )
        pass_results.append(result_df.where("settled"))
        entries_df = result_df.where("NOT settled").drop("settled")
        # Choose the next partition count so that each trie uses about half of its memory budget.
        trie_fraction = least(2 * (length("key") + 2 * NODE_BYTES) / trie_bytes, lit(1))
        num_partitions = entries_df.agg(ceil(F.sum(trie_fraction))).first()[0]
    return reduce(DataFrame.union, pass_results).selectExpr(
        "lower(hex(key)) AS text_sha256", "owner AS keep_id", "copies AS group_size"
    )


def mark_exact_duplicates(
    df: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row, replacing columns of those names.

    Texts are compared after collapsing each run of whitespace to a single space; null is treated as empty.
    Exactly one row per group, one with the smallest id, is marked as kept, even if rows or ids are repeated.
    Null ids sort last. A text larger than ``trie_bytes`` gets its own trie. Empty input returns an empty DataFrame.
    """
    groups_df = build_duplicate_groups(df, text_col, id_col, trie_bytes).selectExpr(
        "text_sha256 AS key",
        "group_size AS members",
        "struct(keep_id, group_size) AS facts",
    )
    group_col = unused_column_prefix(df, "group")
    digest_col = f"{group_col}_key"
    salt_col = f"{group_col}_salt"
    joined_df = salted_join_groups(
        df, sha2(normalise_whitespace(text_col), 256), col(id_col), groups_df, group_col
    )
    # Rows with the same id have the same salt, so the join has already co-located them.
    is_first = (
        row_number().over(
            Window.partitionBy(digest_col, salt_col).orderBy(asc_nulls_last(id_col))
        )
        == 1
    )
    is_kept = is_first & col(id_col).eqNullSafe(col(group_col)["keep_id"])
    marked_df = joined_df.withColumn(
        group_col,
        col(group_col)
        .withField("kept", is_kept)
        .withField("text_sha256", col(digest_col)),
    )
    return flatten_struct(marked_df, group_col).drop(digest_col, salt_col)


def drop_exact_duplicates(
    df: DataFrame, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with only the input columns."""
    keep_keys_df = build_duplicate_groups(df, text_col, id_col).select(
        struct("text_sha256", "keep_id")
    )
    row_key = struct(
        sha2(normalise_whitespace(text_col), 256).alias("text_sha256"),
        col(id_col).alias("keep_id"),
    )
    return select_rows_by_key(df, row_key, keep_keys_df)
