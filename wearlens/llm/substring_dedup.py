"""Substring deduplication that finds repeated passages by prefix doubling.

A window of words can only be repeated if both its halves are. The first level looks up all short windows. Each
later level doubles the length and looks up only windows whose halves are both repeated, until the target length is
reached or no candidates remain.

Documents are hash-partitioned into shards once, and Spark reuses that shuffle at every level. Each shard sends the
key of each distinct candidate window to a bucket, which responds with the indices of the keys that another shard
also sent. Keys are shuffled in packed arrays at a few bytes each, and even a passage that occurs throughout the
corpus costs only one key per shard.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from xxhash import xxh3_128_digest

from wearlens.llm.frames import (
    get_shuffle_partitions,
    configure_arrow_batch_size,
    utf8_bytes,
)
from wearlens.llm.hashing import GOLDEN_GAMMA, mix64
from wearlens.runtime import create_local_dataframe

MIN_SHARD_BYTES = 3 << 20
SHARDS_PER_BUCKET = 3

_REQUEST_SCHEMA = "bucket long, shard long, first_place long, keys binary"
_RESPONSE_SCHEMA = "shard long, length int, places binary"
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text binary, removed_spans array<struct<start: long, end: long>>"


def _doubling_lengths(window_words: int) -> list[int]:
    """Return window lengths from 1 to ``window_words``, where length ``n`` is followed by ``2n`` or ``2n - 1``."""
    lengths = [window_words]
    while lengths[-1] > 1:
        lengths.append((lengths[-1] + 1) // 2)
    return lengths[::-1]


def _shard_bytes(corpus_bytes: int) -> int:
    """Return the target shard size, which scales with the square root of the corpus size.

    This leaves each shard about 16 keys to pack per bucket. Shards hold 3 MB of text for corpora up to 0.25 TB and
    60 MB at 100 TB. A task needs about 20 times the shard size in memory.
    """
    return max(6 * math.isqrt(corpus_bytes), MIN_SHARD_BYTES)


def _key_type(length: int, window_words: int) -> type:
    """Return uint64 for the final level and uint32 for earlier ones, where a collision only adds a candidate."""
    return np.uint64 if length == window_words else np.uint32


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in sorted columns that differ from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and pack the slices into an Arrow binary array."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_array(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


class _Candidates:
    """Candidate duplicate windows of a single length within a shard.

    ``starts`` holds each window's word offset in the shard's concatenated texts.
    ``names`` holds two 64-bit hashes per window: one selects the bucket and the other is the key within it.
    """

    def __init__(self, texts: list[bytes], window_words: int, buckets: int):
        word_hashes = [b"".join(map(xxh3_128_digest, text.split())) for text in texts]
        self.word_counts = np.array(
            [len(hashes) // 16 for hashes in word_hashes], np.int64
        )
        self.names = np.frombuffer(b"".join(word_hashes), np.uint64).reshape(-1, 2)
        self.starts = np.arange(len(self.names))
        self._words_left = (
            np.repeat(np.cumsum(self.word_counts), self.word_counts) - self.starts
        )
        self.length = 1
        self._window_words = window_words
        self._buckets = np.uint64(buckets)

    def grow(self, length: int) -> None:
        """Extend the windows to ``length`` by doubling, keeping only those whose halves are both candidates."""
        for next_length in _doubling_lengths(length):
            if next_length <= self.length:
                continue
            shift = next_length - self.length
            if len(self.starts) == len(self._words_left) - self.length + 1:
                left = slice(None, -shift)
                right = slice(shift, None)
            else:
                right = np.searchsorted(self.starts, self.starts + shift)
                left = np.flatnonzero(
                    np.append(self.starts, -1)[right] == self.starts + shift
                )
                right = right[left]
            self.names = mix64(self.names[left] * GOLDEN_GAMMA + self.names[right])
            self.starts, self.length = self.starts[left], next_length
        self._keep(self._words_left[self.starts] >= length)

    def _keep(self, mask: np.ndarray) -> None:
        self.starts, self.names = self.starts[mask], self.names.compress(mask, axis=0)

    def _sorted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices that sort the windows by bucket and key, along with the sorted buckets and keys."""
        buckets = (self.names[:, 0] >> 32) * self._buckets >> 32
        keys = self.names[:, 1].astype(_key_type(self.length, self._window_words))
        order = (
            np.argsort(buckets << 32 | keys)
            if keys.itemsize == 4
            else np.lexsort((keys, buckets))
        )
        return order, buckets[order], keys[order]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (bucket, key) pairs to look up as two arrays. Responses index into these arrays."""
        _, buckets, keys = self._sorted()
        is_first = _run_starts(buckets, keys)
        return buckets[is_first].astype(np.int64), keys[is_first]

    def keep_repeated(self, shared_key_indices: np.ndarray) -> None:
        order, buckets, keys = self._sorted()
        key_indices = np.cumsum(_run_starts(buckets, keys)) - 1
        is_repeated = np.bincount(key_indices) > 1
        is_repeated[shared_key_indices] = True
        keep_mask = np.empty(len(order), bool)
        keep_mask[order] = is_repeated[key_indices]
        self._keep(keep_mask)


def _replay_candidates(
    window_words: int,
    buckets: int,
    levels: list[int],
    texts: list[bytes],
    answers: pa.Table,
) -> _Candidates:
    """Rebuild a shard's candidates by replaying the responses from completed levels."""
    candidates = _Candidates(texts, window_words, buckets)
    for length in levels:
        candidates.grow(length)
        if not len(candidates.starts):
            break
        candidates.keep_repeated(
            _unpack_array(
                answers.filter(pc.field("length") == length)["places"], np.uint32
            )
        )
    return candidates


def _build_key_requests(
    replay: partial, length: int, shard: pa.Table, answers: pa.Table
) -> pa.Table:
    candidates = replay(shard["text"].to_pylist(), answers)
    candidates.grow(length)
    buckets, keys = candidates.distinct()
    starts = np.flatnonzero(_run_starts(buckets))
    shards = np.full(len(starts), shard["shard"][0].as_py())
    return pa.table(
        {
            "bucket": buckets[starts],
            "shard": shards,
            "first_place": starts,
            "keys": _packed(keys, starts),
        }
    )


def _received(
    batches: Iterator[pa.RecordBatch], key_type: type, chunk_size: int
) -> Iterator[list[tuple]]:
    """Yield a bucket's keys and their locations in chunks. A location packs the shard id and key index into an int."""
    chunk, size = [], 0
    for batch in batches:
        keys = _unpack_array(batch["keys"], key_type)
        counts = pc.binary_length(batch["keys"]).to_numpy() // keys.itemsize
        base_locations = (
            batch["shard"].to_numpy() << 32 | batch["first_place"].to_numpy()
        )
        chunk.append(
            (
                keys,
                np.arange(len(keys))
                + np.repeat(base_locations + counts - np.cumsum(counts), counts),
            )
        )
        size += len(keys)
        if size >= chunk_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _find_shared_keys(
    length: int, chunks: Iterator[list[tuple]]
) -> Iterator[pa.RecordBatch]:
    """Yield, per shard, the indices of keys also found in another shard. One location per key is kept across chunks."""
    seen = []
    for chunk in chunks:
        keys, locations = map(np.concatenate, zip(*seen, *chunk))
        order = np.argsort(keys)
        keys, locations = keys[order], locations[order]
        is_first = _run_starts(keys)
        seen = [(keys[is_first], locations[is_first])]
        shared_locations = np.sort(
            locations[~(is_first & np.append(is_first[1:], True))]
        )
        starts = np.flatnonzero(_run_starts(shared_locations >> 32))
        yield pa.record_batch(
            {
                "shard": shared_locations[starts] >> 32,
                "length": np.full(len(starts), length, np.int32),
                "places": _packed(shared_locations.astype(np.uint32), starts),
            }
        )


def _cut(
    replay: partial, window_words: int, shard: pa.Table, answers: pa.Table
) -> pa.Table:
    texts = shard["text"].to_pylist()
    repeated = replay(texts, answers)
    coverage_deltas = np.zeros(repeated.word_counts.sum() + 1, np.int32)
    coverage_deltas[repeated.starts] += 1
    coverage_deltas[repeated.starts + window_words] -= 1
    kept_texts, spans = [], []
    for text, keep_mask in zip(
        texts,
        np.split(np.cumsum(coverage_deltas) == 0, np.cumsum(repeated.word_counts)),
    ):
        if keep_mask.all():
            words, boundaries = text.split(), []
        else:
            words = compress(text.split(), keep_mask.tolist())
            boundaries = np.flatnonzero(
                np.diff(keep_mask, prepend=True, append=True)
            ).tolist()
        kept_texts.append(b" ".join(words))
        spans.append(list(zip(boundaries[::2], boundaries[1::2])))
    return pa.table(
        {
            "id": shard["id"],
            "n_words": repeated.word_counts,
            "n_removed": pa.array(
                [sum(end - start for start, end in row) for row in spans], pa.int64()
            ),
            "kept_text": pa.array(kept_texts, pa.binary()),
            "removed_spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
        }
    )


def _cogroup_with_responses(
    shards: DataFrame, answers: DataFrame, func: partial, schema: str
) -> DataFrame:
    cogrouped = shards.groupBy("shard").cogroup(answers.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, shard_responses: func(shard, shard_responses), schema
    )


def _resolve_key_requests(
    requests: DataFrame, length: int, key_type: type, chunk_size: int
) -> DataFrame:
    def resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_shared_keys(length, _received(batches, key_type, chunk_size))

    # Repartition so that later levels reuse this level's shuffle output instead of recomputing the responses.
    return (
        requests.groupBy("bucket")
        .applyInArrow(resolve_bucket, _RESPONSE_SCHEMA)
        .repartition("shard")
    )


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 35,
    first_level_words: int = 8,
    text: str = "text",
    doc_id: str = "doc_id",
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the corpus.

    Returns one row per document: its id, ``n_words``, ``n_removed``, ``kept_text`` (words joined by single spaces)
    and ``removed_spans`` (zero-based, end-exclusive word offsets). All occurrences are removed, including repeats
    within a document. Windows are compared by a 64-bit hash within a bucket selected by a second hash, so there are
    no false negatives, and the false positive rate is about one window in 10^12 even at 100 TB. Windows shorter than
    ``first_level_words`` are doubled without a lookup, since most of them are repeated. That setting and
    ``shard_bytes`` affect performance, not the result.

    Null and empty texts have no words, and nothing is removed from a text shorter than a window. Duplicate rows
    count as repeats. Ids are passed through, so they may be null or duplicated; other columns are ignored. Empty
    input produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    texts = documents.select(col(doc_id).alias("id"), utf8_bytes(text).alias("text"))
    corpus_bytes = texts.agg(F.sum(F.length("text") + 50)).first()[0] or 0
    shard_bytes = shard_bytes or _shard_bytes(corpus_bytes)
    min_partitions = get_shuffle_partitions(spark)
    n_shards = max(corpus_bytes // shard_bytes, min_partitions)
    n_buckets = max(n_shards // SHARDS_PER_BUCKET, min_partitions)
    shards = texts.withColumn(
        "shard", pmod(xxhash64("id", "text"), lit(n_shards))
    ).repartition("shard")

    levels = [
        length
        for length in _doubling_lengths(window_words)
        if length >= min(first_level_words, window_words)
    ]
    replay = partial(_replay_candidates, window_words, n_buckets)
    responses = create_local_dataframe(spark, [], _RESPONSE_SCHEMA)
    for i, length in enumerate(levels):
        requests = _cogroup_with_responses(
            shards,
            responses,
            partial(_build_key_requests, partial(replay, levels[:i]), length),
            _REQUEST_SCHEMA,
        )
        responses = responses.union(
            _resolve_key_requests(
                requests, length, _key_type(length, window_words), shard_bytes // 2
            )
        )
    deduplicate_shard = partial(_cut, partial(replay, levels), window_words)
    result = _cogroup_with_responses(
        shards,
        responses,
        deduplicate_shard,
        f"id {texts.schema['id'].dataType.simpleString()}, {_RESULT_SCHEMA}",
    )
    return result.withColumn(
        "kept_text", col("kept_text").cast("string")
    ).withColumnRenamed("id", doc_id)
