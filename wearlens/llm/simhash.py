"""SimHash near-duplicate detection using signatures with one wildcard bit.

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance ``k`` has a segment that
differs by at most one bit. Each segment is indexed under every variant with one bit masked. An equi-join on these
signatures produces candidate pairs, whose full Hamming distance is then verified.

The join operates on blocks of fingerprints that share a segment, never on documents. Fingerprints are deduplicated
first, skewed segments are split into several blocks, and each pair of blocks emits only enough edges to connect
its matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wearlens.llm.components import connected_components, find_roots
from wearlens.llm.frames import (
    with_computed_fields,
    salted_join_groups,
    records,
    row_key,
    select_rows_by_key,
    utf8_bytes,
)
from wearlens.runtime import materialize

BITS = 64
HASH_SEED = 42
BLOCK_SIZE = 512

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
_COMPARISONS_PER_BATCH = 1 << 19


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the text's shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def add_fingerprints(
    documents: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column of type long.

    A text shorter than ``shingle_words`` is treated as a single shingle. A text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(value, shingle_words) for value in texts.to_pylist()
        ]
        return records(fingerprint=pa.array(fingerprints, pa.int64()))

    return with_computed_fields(
        documents, utf8_bytes(text), fingerprint_batch, "fingerprint long"
    )


def _low_bits_mask(count: int) -> str:
    return f"shiftrightunsigned(-1L, {BITS - count})"


def _segment_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Group fingerprints sharing a ``value`` in bits ``low`` to ``high`` into blocks of up to about ``block_size``."""
    n_segments = max_distance // 2 + 1
    segment_exprs = [
        expr(
            f"struct({low} AS low, {end - 1} AS high, fingerprint & shiftleft({_low_bits_mask(end - low)}, {low}) AS value)"
        )
        for low, end in pairwise(BITS * i // n_segments for i in range(n_segments + 1))
    ]
    segments = fingerprints.select("fingerprint", inline(array(*segment_exprs)))
    key_cols = ["low", "high", "value"]
    skewed_segments = materialize(
        segments.groupBy(*key_cols).count().filter(col("count") > block_size)
    )
    n_blocks = ceil(coalesce("count", lit(1)) / block_size)
    return (
        segments.join(skewed_segments, key_cols, "left")
        .withColumn("block", pmod(xxhash64("fingerprint"), n_blocks))
        .repartition(*key_cols, "block")
        .groupBy(*key_cols, "block")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _wildcard_signatures(blocks: DataFrame, masked_value: int) -> DataFrame:
    """Generate each block's signatures that mask either its lowest bit or a bit equal to ``masked_value``.

    Segments that differ by one bit have a 0 at that position on one side of the join and a 1 on the other. Equal
    segments share all their signatures, so the lowest bit's signature is enough to match them.
    """
    return (
        blocks.withColumn("wildcard", explode(sequence("low", "high")))
        .withColumn("hidden", getbit("value", "wildcard"))
        .filter(f"wildcard = low OR hidden = {masked_value}")
        .selectExpr(
            "wildcard",
            "value & ~shiftleft(1L, wildcard) AS rest",
            "hidden",
            "block",
            "members",
        )
    )


def _close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of distinct fingerprints within ``max_distance``, comparing row-aligned blocks in bounded batches."""
    left_sizes, right_sizes = (
        blocks.value_lengths().to_numpy().astype(np.int64) for blocks in (left, right)
    )
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    pair_counts = np.repeat(right_sizes, left_sizes)
    right_offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    batch_ids = np.cumsum(pair_counts) // _COMPARISONS_PER_BATCH
    for rows in np.split(
        np.arange(len(left_values)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        counts = pair_counts[rows]
        src = np.repeat(left_values[rows], counts)
        dst = right_values[
            np.arange(len(src))
            + np.repeat(right_offsets[rows] + counts - np.cumsum(counts), counts)
        ]
        is_match = (np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance) & (
            src != dst
        )
        yield src[is_match], dst[is_match]


def _spanning_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs in _close_pairs(batch["ones"], batch["others"], max_distance):
            nodes, roots = find_roots(*pairs)
            yield pa.record_batch(
                {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
            )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return materialized edges (``one``, ``other``) between distinct fingerprints.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    blocks = _segment_blocks(fingerprints, max_distance, block_size)
    same_signature = expr("a.wildcard = b.wildcard AND a.rest = b.rest")
    in_canonical_order = expr(
        "a.hidden < b.hidden OR a.hidden = b.hidden AND a.block <= b.block"
    )
    # Verify pairs of singleton blocks in the join condition to filter out false positives early.
    is_candidate = expr(
        f"size(a.members) + size(b.members) > 2 OR bit_count(a.members[0] ^ b.members[0]) BETWEEN 1 AND {max_distance}"
    )
    # Force a sort-merge join: Spark estimates the signatures' size from the blocks, about 12x too low,
    # and would otherwise broadcast them.
    right_signatures = _wildcard_signatures(blocks, 1).hint("merge")
    # Edge selection depends on row order within a task. If the edges were shuffled, a retry could mix output from
    # two attempts. Writing them from the same task commits each attempt's edges atomically.
    return materialize(
        _wildcard_signatures(blocks, 0)
        .alias("a")
        .join(
            right_signatures.alias("b"),
            same_signature & in_canonical_order & is_candidate,
        )
        .repartition("a.wildcard", "a.rest", "a.block", "b.block")
        .selectExpr("a.members AS ones", "b.members AS others")
        .mapInArrow(partial(_spanning_links, max_distance), "one long, other long")
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component.

    Expects a materialized DataFrame with ``id`` and ``fingerprint`` columns.
    """
    distinct = materialize(
        df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("members")
        )
    )
    roots = connected_components(link_fingerprints(distinct, max_distance, block_size))
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy(col("root").alias("key")).agg(
        F.count("*").alias("members"),
        struct(F.min("id").alias("component_id")).alias("facts"),
    )
    labelled = salted_join_groups(
        with_roots, col("root"), col("fingerprint"), materialize(components), "facts"
    )
    by_fingerprint = materialize(
        labelled.selectExpr("fingerprint AS key", "members", "facts")
    )
    joined = salted_join_groups(
        df, col("fingerprint"), col("id"), by_fingerprint, "facts"
    )
    return joined.select(*df.columns, "facts.component_id")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    The full text is fingerprinted, with ASCII letters lowercased. Null texts and texts with no words have
    fingerprint zero, which is matched like any other. Duplicate rows are preserved. ``component_id`` is null only
    if every id in the group is null. Empty input produces empty output, and other columns are ignored.
    """
    texts = documents.select(col(doc_id).alias("id"), col(text).alias("text"))
    fingerprints = materialize(add_fingerprints(texts, shingle_words).drop("text"))
    return group_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", doc_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by a hash of the text. Only one copy of a duplicate row is kept.
    """
    key = row_key(doc_id, text)
    texts = documents.select(key.alias("doc_id"), col(text).alias("text"))
    groups = near_duplicate_groups(texts, shingle_words, max_distance)
    return select_rows_by_key(
        documents, key, groups.filter("doc_id = component_id").select("doc_id")
    )
