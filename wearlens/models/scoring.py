"""Score readings with a forest as a narrow transformation over Arrow batches, with no shuffle.

A forest with thousands of splits is too large for Spark codegen, and node-by-node traversal is slow in NumPy.
Following Lucchese et al. (2015), leaves are encoded as bits in 64-bit words. Each feature value selects a
bitmask of the leaves whose bounds contain it, and ANDing the masks of all features gives the leaves reached.

Most readings fall into a few leaves per tree, so the leaves with the most training samples are searched first.
Once a reading has matched a leaf in every tree, it skips the remaining blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wearlens.domain import LABEL
from wearlens.functions.metrics import predicted_class, sum_columns
from wearlens.functions.sensors import with_model_inputs
from wearlens.models.forest import Forest, to_feature_matrix

# Both limits keep a task's working set within the CPU cache.
_WORDS_PER_BLOCK = 128
_ROWS_PER_BATCH = 256


class _LeafIndex(NamedTuple):
    """Bitmask index over a forest's leaves, with ``blocks`` ordered by descending training sample count.

    Each block is ``(leaf lookup by word and bit, [(edges, masks) for each feature])``. No word spans two trees,
    so at most one bit per word remains set. Bit position 64 means no match. Unused bits map to an unreachable
    sentinel leaf, indexed one past the last real leaf.
    """

    tree_count: int
    blocks: list[tuple]


def _build_leaf_index(forest: Forest) -> _LeafIndex:
    leaf_count = len(forest.tree_id)
    leaf_order = np.lexsort((-forest.samples, forest.tree_id))
    bit = (np.arange(leaf_count) - np.searchsorted(forest.tree_id, forest.tree_id)) % 64
    word = np.cumsum(bit == 0) - 1
    leaf_lookup = np.full((word[-1] + 1, 65), leaf_count)
    leaf_lookup[word, bit] = leaf_order
    leaf_lookup = leaf_lookup[
        np.argsort(-np.bincount(word, forest.samples[leaf_order]), kind="stable")
    ]
    sentinel_bounds = np.full(len(forest.features), np.inf)
    lower_bounds = np.vstack([forest.lower, sentinel_bounds])
    upper_bounds = np.vstack([forest.upper, sentinel_bounds])

    blocks = []
    for start in range(0, len(leaf_lookup), _WORDS_PER_BLOCK):
        block = leaf_lookup[start : start + _WORDS_PER_BLOCK]
        leaves = block[:, :64].ravel()
        selectors = []
        for lower, upper in zip(
            lower_bounds[leaves].T.copy(), upper_bounds[leaves].T.copy()
        ):
            bounds = np.concatenate([lower, upper, [np.inf]])
            edges = np.unique(bounds[~np.isnan(bounds)])
            out_of_bounds = (edges[:, None] <= lower) | (edges[:, None] > upper)
            selectors.append(
                (
                    edges,
                    ~np.packbits(out_of_bounds, axis=1, bitorder="little").view("<u8"),
                )
            )
        blocks.append((block, selectors))
    return _LeafIndex(forest.tree_count, blocks)


def _reached_leaves(
    index: _LeafIndex, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (reading indices, leaf reached per word) for each block and batch, skipping fully matched readings."""
    remaining_trees = np.full(values.shape[1], index.tree_count)
    for leaf_lookup, selectors in index.blocks:
        pending = np.flatnonzero(remaining_trees)
        feature_bins = [
            np.searchsorted(edges, row.take(pending))
            for (edges, _), row in zip(selectors, values)
        ]
        word_starts = np.arange(len(leaf_lookup)) * leaf_lookup.shape[1]
        for start in range(0, len(pending), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            feature_masks = (
                masks.take(bins[rows], axis=0)
                for (_, masks), bins in zip(selectors, feature_bins)
            )
            leaf_mask = next(feature_masks)
            for mask in feature_masks:
                leaf_mask &= mask
            bit = np.bitwise_count(leaf_mask - 1)
            remaining_trees[pending[rows]] -= (bit < 64).sum(axis=1, dtype=np.uint16)
            yield pending[rows], leaf_lookup.take(word_starts + bit)


def _sum_leaf_probabilities(
    index: _LeafIndex, failure_share: np.ndarray, values: np.ndarray
) -> np.ndarray:
    leaf_probs = np.append(failure_share, 0.0)
    sums = np.zeros(values.shape[1])
    for rows, leaves in _reached_leaves(index, values):
        sums[rows] += leaf_probs.take(leaves).sum(axis=1)
    return sums


def score_matrix(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Return failure probabilities for in-memory readings, one per column of ``values``."""
    return (
        _sum_leaf_probabilities(_build_leaf_index(forest), forest.failure_share, values)
        / forest.tree_count
    )


def failure_probability(df: DataFrame, forest: Forest) -> Column:
    """Return a column expression that computes the forest's score from the imputed features of ``df``."""
    forest_bc = df.sparkSession.sparkContext.broadcast(
        (_build_leaf_index(forest), forest.failure_share)
    )
    tree_count = forest.tree_count

    def forest_score(*columns: pa.Array) -> pa.Array:
        return pa.array(
            _sum_leaf_probabilities(*forest_bc.value, to_feature_matrix(columns))
            / tree_count
        )

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when filtering on the score.
    return arrow_udf(forest_score, "double").asNondeterministic()(*forest.features)


def score(imputed_df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``failure_prob``, the ``predicted`` class, and any optional features the forest requires."""
    scored_df = with_model_inputs(imputed_df, forest.features).withColumn(
        "failure_prob", failure_probability(imputed_df, forest)
    )
    return scored_df.withColumn("predicted", predicted_class())


def count_readings_per_leaf(imputed_df: DataFrame, forest: Forest) -> DataFrame:
    """Count ``readings``, ``labelled`` readings and ``failures`` per leaf. Each task emits one row per leaf."""
    forest_bc = imputed_df.sparkSession.sparkContext.broadcast(
        (_build_leaf_index(forest), forest.tree_id, forest.node_no)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, tree_id, node_no = forest_bc.value
        counts = np.zeros(3 * (len(tree_id) + 1), np.int64)
        for batch in batches:
            outcome = batch.column(0).to_numpy()
            for rows, leaves in _reached_leaves(
                index, to_feature_matrix(batch.columns[1:])
            ):
                counts += np.bincount(
                    (3 * leaves + outcome[rows, None]).ravel(), minlength=len(counts)
                )
        n_ok, n_failed, n_unlabelled = counts.reshape(-1, 3)[:-1].T
        yield pa.record_batch(
            {
                "tree_id": tree_id,
                "node_no": node_no.astype(np.int32),
                "readings": n_ok + n_failed + n_unlabelled,
                "labelled": n_ok + n_failed,
                "failures": n_failed,
            }
        )

    return (
        imputed_df.selectExpr(
            f"if({LABEL} IN (0, 1), {LABEL}, 2) AS outcome", *forest.features
        )
        .mapInArrow(
            aggregate_partition,
            "tree_id long, node_no int, readings long, labelled long, failures long",
        )
        .groupBy("tree_id", "node_no")
        .agg(*sum_columns("readings", "labelled", "failures"))
    )
