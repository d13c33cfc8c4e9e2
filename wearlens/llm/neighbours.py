"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The forest is fitted on a bounded sample and broadcast, and every vector is assigned to one leaf per tree. Each query
probes leaves in priority order and is cogrouped with their vectors, which are then reranked by exact inner product.
The number of leaves to probe is calibrated by running a brute-force search on a sample of the queries and choosing
the smallest number that reaches the target recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    xxhash64,
)

from wearlens.llm.frames import with_computed_fields, records
from wearlens.llm.projection_forest import ProjectionForest
from wearlens.runtime import materialize

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class SearchSettings:
    trees: int = 8
    """Number of trees. Each has about sqrt(n) leaves for n vectors, if the sample supports that many splits."""
    max_sample: int = 50_000
    """Maximum number of vectors used to fit the splits. All vectors are still indexed."""
    target_recall: float = 0.95
    trial_queries: int = 200
    """Maximum number of queries searched by brute force to estimate recall."""
    block_size: int = 1024
    """Leaves with more vectors or queries than this are split into blocks, with block pairs spread across tasks."""
    seed: int = 42


class _Matches(NamedTuple):
    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def pick(self, indexer: np.ndarray) -> "_Matches":
        return _Matches(*(column[indexer] for column in self))

    def best(self, count: int) -> "_Matches":
        """Return the top ``count`` distinct matches per query, by descending score and then ascending ID."""
        ranked = self.pick(np.lexsort((self.ids, -self.scores, self.query_ids)))
        is_first = np.ones(len(ranked.ids), bool)
        is_first[1:] = (ranked.ids[1:] != ranked.ids[:-1]) | (
            ranked.query_ids[1:] != ranked.query_ids[:-1]
        )
        ranked = ranked.pick(is_first)
        return ranked.pick(
            np.arange(len(ranked.ids))
            - np.searchsorted(ranked.query_ids, ranked.query_ids)
            < count
        )

    def to_batch(self) -> pa.RecordBatch:
        query_ids, starts = np.unique(self.query_ids, return_index=True)
        offsets = np.append(starts, len(self.ids)).astype(np.int32)
        ids, scores = (
            pa.ListArray.from_arrays(offsets, column)
            for column in (self.ids, self.scores)
        )
        return pa.record_batch({"query_id": query_ids, "ids": ids, "scores": scores})

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> "_Matches":
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["ids"].value_lengths().to_numpy()
        )
        return cls(
            query_ids,
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _rerank(
    queries: pa.Table, candidates: pa.Table, count: int, width: int
) -> pa.RecordBatch:
    """Return the top ``count`` candidates for each query by inner product.

    Candidates are shortlisted with a matrix product. Its rounding depends on the block shape, so the final scores
    are recomputed pair by pair to ensure that identical vectors tie exactly across blocks.
    """
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    left = _to_padded_matrix(queries["vector"], width)
    right = _to_padded_matrix(candidates["vector"], width)
    not_self = query_ids[:, None] != ids
    approx = np.where(not_self, left @ right.T, -np.inf)
    kth = max(len(ids) - count, 0)
    tolerance = 1e-15 * width * np.abs(left).sum(axis=1) * np.abs(right).max()
    query_idx, match_idx = np.nonzero(
        not_self
        & (approx >= (np.partition(approx, kth, axis=1)[:, kth] - tolerance)[:, None])
    )
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = (left[query_idx[batch]] * right[match_idx[batch]]).sum(axis=1)
    return _Matches(query_ids[query_idx], ids[match_idx], scores).best(count).to_batch()


def _merge_sorted(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge batches sorted by query ID, keeping the top ``count`` matches per query.

    Only the last query in a batch can continue into the next, so only its top matches are carried over.
    """
    pending = []
    for batch in batches:
        merged = _Matches.from_batch(
            pa.concat_batches([*(row.cast(batch.schema) for row in pending), batch])
        )
        top_k = merged.best(count).to_batch()
        yield top_k.slice(0, len(top_k) - 1)
        pending = [top_k.slice(len(top_k) - 1)]
    yield from pending


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    by_query = matches.repartition("query_id").sortWithinPartitions("query_id")
    top_k = by_query.mapInArrow(partial(_merge_sorted, count), _MATCHES_SCHEMA)
    exploded = top_k.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return exploded.selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS id", "col.scores AS score"
    )


def _select_valid_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Select finite, nonzero vectors with non-null IDs, keeping the lexicographically greatest vector per ID."""
    vectors = df.select(
        col(vec_id).cast("long").alias("id"), col(embedding).alias("vector")
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    vectors = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _cap_duplicate_vectors(df: DataFrame, count: int) -> DataFrame:
    """Keep the ``count + 1`` smallest IDs per distinct vector. Duplicates always tie, so no other ID can be returned.

    Spark drops the excess duplicates map-side, so a vector that makes up a third of the table costs no more than
    one with a few duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.withColumn("turn", row_number).filter(col("turn") <= count + 1).drop("turn")
    )


def _sample(df: DataFrame, limit: int, seed: int) -> pa.Table:
    """Collect the rows with the smallest seeded hashes. Prefiltering keeps each task from emitting ``limit`` rows."""
    sample_key = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    return (
        df.filter(sample_key * df.count() <= 1.2 * limit + 50)
        .orderBy(sample_key, "id")
        .limit(limit)
        .toArrow()
    )


class _Index:
    """A broadcast projection forest and a materialized table of all vectors with their leaf assignments."""

    def __init__(self, df: DataFrame, width: int, settings: SearchSettings):
        self._width, self._settings = width, settings
        count, max_norm = df.selectExpr(
            "count(*)", "max(aggregate(vector, 0d, (norm, x) -> hypot(norm, x)))"
        ).first()
        sample = _to_padded_matrix(
            _sample(df, settings.max_sample, settings.seed)["vector"], width
        )
        depth = int(math.log2(max(min(math.sqrt(count), len(sample) / 4), 1)))
        forest = ProjectionForest.fit(
            sample, max_norm, settings.trees, depth, settings.seed
        )
        self._forest = forest_bc = df.sparkSession.sparkContext.broadcast(forest)

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return records(
                leaves=pa.array(
                    list(forest_bc.value.leaves(_to_padded_matrix(vectors, width))),
                    pa.list_(pa.int64()),
                )
            )

        self._rows = materialize(
            with_computed_fields(df, col("vector"), assign_leaves, "leaves array<long>")
        )
        # Safe to collect: the number of leaves is bounded by the number of trees times the sample size.
        self._leaf_counts = _count_by_leaf(self._rows)

    def leaves_needed(self, queries: DataFrame, count: int) -> int:
        """Estimate how many leaves to probe for the target recall, using brute-force results for a query sample."""
        query_sample = _sample(
            queries, self._settings.trial_queries, self._settings.seed
        )
        width = self._width
        block_size = self._settings.block_size

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = []
            for batch in batches:
                starts = range(0, len(batch), block_size)
                block_matches = [
                    _rerank(query_sample, batch.slice(start, block_size), count, width)
                    for start in starts
                ]
                top_k = [
                    _Matches.from_batch(pa.concat_batches(top_k + block_matches))
                    .best(count)
                    .to_batch()
                ]
            yield from top_k

        ground_truth = broadcast(
            _rank_matches(
                self._rows.drop("leaves").mapInArrow(
                    brute_force_search, _MATCHES_SCHEMA
                ),
                count,
            )
        )
        neighbour_leaves = (
            self._rows.join(ground_truth, "id")
            .groupBy("query_id")
            .agg(collect_list("leaves"))
        )
        neighbour_leaves = dict(neighbour_leaves.collect())
        depths = []
        probe_orders = self._forest.value.searches(
            _to_padded_matrix(query_sample["vector"], width)
        )
        for query_id, probe_order in zip(query_sample["id"].to_pylist(), probe_orders):
            depths.extend(
                _search_depths(probe_order, neighbour_leaves.get(query_id, []))
            )
        if not depths:
            return 1
        num_probes = sorted(depths)[
            math.ceil(self._settings.target_recall * len(depths)) - 1
        ]
        recall = np.mean(np.array(depths) <= num_probes)
        leaves = self._forest.value.thresholds.size
        log.info(
            "Recall %.3f on %d trial queries with %d of %d leaves",
            recall,
            len(query_sample),
            num_probes,
            leaves,
        )
        return num_probes

    def search(self, queries: DataFrame, count: int, leaves: int) -> DataFrame:
        sizes = np.zeros(self._forest.value.thresholds.size, np.int64)
        sizes[self._leaf_counts["leaf"].to_numpy()] = self._leaf_counts[
            "count"
        ].to_numpy()
        width = self._width
        block_size = self._settings.block_size
        probe = partial(_probe, self._forest, sizes, width, leaves, count + 1)
        probes = materialize(
            with_computed_fields(queries, col("vector"), probe, "leaves array<long>")
        )

        counts = self._leaf_counts.join(
            _count_by_leaf(probes),
            "leaf",
            join_type="inner",
            right_suffix="_of_queries",
        )
        block_counts = queries.sparkSession.createDataFrame(counts).select(
            "leaf",
            ceil(col("count") / block_size).alias("row_blocks"),
            ceil(col("count_of_queries") / block_size).alias("query_blocks"),
        )

        def rerank_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            empty = _Matches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            return pa.table(
                _rerank(query_block, row_block, count, width)
                if len(query_block) and len(row_block)
                else empty.to_batch()
            )

        tiles = _group_into_tiles(probes, block_counts, "query", "row").cogroup(
            _group_into_tiles(self._rows, block_counts, "row", "query")
        )
        return _rank_matches(tiles.applyInArrow(rerank_tile, _MATCHES_SCHEMA), count)


def _count_by_leaf(df: DataFrame) -> pa.Table:
    return df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()


def _search_depths(
    probe_order: Iterator[int], neighbour_leaves: list[list[int]]
) -> Iterator[int]:
    """Yield the number of probes needed to reach each neighbour, given the leaves that contain it."""
    for depth, leaf in enumerate(probe_order, start=1):
        yield from (depth for leaf_ids in neighbour_leaves if leaf in leaf_ids)
        if not (
            neighbour_leaves := [
                leaf_ids for leaf_ids in neighbour_leaves if leaf not in leaf_ids
            ]
        ):
            return


def _probe(
    forest: Broadcast,
    sizes: np.ndarray,
    width: int,
    leaves: int,
    enough: int,
    queries: pa.Array,
) -> pa.Array:
    """Select the first ``leaves`` leaves per query, adding more until one tree supplies ``enough`` distinct candidates."""
    sizes = sizes.tolist()
    leaves_per_tree = forest.value.leaves_per_tree
    probes = []
    for probe_order in forest.value.searches(_to_padded_matrix(queries, width)):
        leaf_ids = []
        candidates_per_tree = [0] * (len(sizes) // leaves_per_tree)
        for depth, leaf in enumerate(probe_order, start=1):
            leaf_ids.append(leaf)
            candidates_per_tree[leaf // leaves_per_tree] += sizes[leaf]
            if depth >= leaves and max(candidates_per_tree) >= enough:
                break
        probes.append(leaf_ids)
    return records(leaves=pa.array(probes, pa.list_(pa.int64())))


def _group_into_tiles(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Group by leaf and block pair, hashing each vector to one ``side`` block and replicating it per ``other_side`` block."""
    return (
        df.select("id", "vector", explode("leaves").alias("leaf"))
        .join(broadcast(block_counts), "leaf")
        .selectExpr(
            "id",
            "vector",
            "leaf",
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        .groupBy("leaf", "query_block", "row_block")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, the vector ID and ``score``. The score is the double-precision
    inner product, with ties broken by ascending ID. A vector with the same ID as the query is excluded; if fewer
    than ``count`` others exist, all are returned.

    Rows are dropped if their ID is null or their vector is null, empty, all zeros, or has a null or non-finite
    component. Rows are deduplicated by ID, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded, and other columns are ignored. The result is empty if there are no vectors or no queries.
    """
    candidates = materialize(
        _cap_duplicate_vectors(_select_valid_vectors(vectors, vec_id, embedding), count)
    )
    valid_queries = materialize(_select_valid_vectors(queries, vec_id, embedding))
    widths = [
        df.agg(F.max(size("vector"))).first()[0] for df in (candidates, valid_queries)
    ]
    if None in widths:
        matches = _rank_matches(
            vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA), count
        )
    else:
        index = _Index(candidates, max(widths), settings)
        matches = index.search(
            valid_queries, count, index.leaves_needed(valid_queries, count)
        )
    return matches.withColumnRenamed("id", vec_id)
