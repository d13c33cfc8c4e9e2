"""A stored forest in the form that tasks work with: every leaf as a box of feature ranges."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from wearlens.domain import FEATURES
from wearlens.errors import InputError

# Forests are broadcast, so their size is checked first. It depends on the training settings and not on the
# amount of data: 100 full trees of depth 10 have 204,700 nodes.
MAX_FOREST_NODES = 2_000_000


@dataclass(frozen=True)
class Forest:
    """The leaves of a forest, ordered by tree. Matrices have a row per leaf and a column per feature.

    A reading reaches a leaf if ``lower < value <= upper`` for all features; NaN stands for no bound.
    ``cover`` is the share of the training weight that the splits on a feature send towards the leaf.
    ``failure_share`` is the leaf's probability; the score is its mean over the leaves reached, one per tree.
    ``samples`` counts the training rows that reached the leaf.
    """

    model_id: int
    features: tuple[str, ...]
    tree_count: int
    tree_id: np.ndarray
    node_no: np.ndarray
    failure_share: np.ndarray
    samples: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    cover: np.ndarray

    @property
    def base_value(self) -> float:
        """The expected score when no feature is known."""
        return float(self.failure_share @ self.cover.prod(axis=1)) / self.tree_count

    @classmethod
    def from_arrow(
        cls, trees: pa.Table, features: Sequence[str] = FEATURES
    ) -> "Forest":
        """Walk down all trees at once, level by level."""
        tree_sizes = pc.list_value_length(trees["nodes"]).to_numpy()
        roots = np.cumsum(tree_sizes) - tree_sizes
        root_of = np.repeat(roots, tree_sizes)
        nodes = pa.Table.from_struct_array(pc.list_flatten(trees["nodes"]))
        split_feature = pc.index_in(nodes["feature"], pa.array(features))
        if split_feature.null_count != nodes["feature"].null_count:
            raise InputError(
                f"The forest splits on features other than {', '.join(features)}"
            )
        split_feature = split_feature.fill_null(-1).to_numpy()
        threshold = nodes["threshold"].to_numpy()
        left, right = (
            root_of + nodes[side].fill_null(0).to_numpy()
            for side in ("left_child", "right_child")
        )
        failure_weight = nodes["weight_failure"].to_numpy()
        weight = nodes["weight_ok"].to_numpy() + failure_weight

        lower, upper, cover = (
            np.full((len(nodes), len(features)), start)
            for start in (np.nan, np.nan, 1.0)
        )
        is_leaf, level = split_feature < 0, roots
        while level.size:
            parents = level[~is_leaf[level]]
            on = split_feature[parents]
            lefts = left[parents]
            rights = right[parents]
            for children in (lefts, rights):
                for matrix in (lower, upper, cover):
                    matrix[children] = matrix[parents]
                cover[children, on] *= weight[children] / (
                    weight[lefts] + weight[rights]
                )
            upper[lefts, on] = np.fmin(upper[lefts, on], threshold[parents])
            lower[rights, on] = np.fmax(lower[rights, on], threshold[parents])
            level = np.concatenate([lefts, rights])

        tree_id = np.repeat(trees["tree_id"].to_numpy(), tree_sizes)
        leaves = np.flatnonzero(is_leaf)
        leaves = leaves[np.argsort(tree_id[leaves], kind="stable")]
        return cls(
            model_id=trees["model_id"][0].as_py(),
            features=tuple(features),
            tree_count=len(trees),
            tree_id=tree_id[leaves],
            node_no=leaves - root_of[leaves],
            failure_share=failure_weight[leaves] / weight[leaves],
            samples=nodes["samples"].fill_null(0).to_numpy()[leaves],
            lower=lower[leaves],
            upper=upper[leaves],
            cover=cover[leaves],
        )


def get_forest_node_counts(trees: DataFrame) -> dict[int, int]:
    """The number of nodes of each forest in a table of trees, by ascending ``model_id``."""
    sizes = dict(sorted(trees.groupBy("model_id").agg(F.sum(size("nodes"))).collect()))
    if not sizes:
        raise InputError("The table of trees holds no forest")
    return sizes


def load_forest(trees: DataFrame, features: Sequence[str] = FEATURES) -> Forest:
    """The current forest of a table of trees: the one with the highest ``model_id``."""
    model_id, nodes = get_forest_node_counts(trees).popitem()
    if nodes > MAX_FOREST_NODES:
        raise InputError(
            f"{nodes} tree nodes are too many to broadcast; the limit is {MAX_FOREST_NODES}"
        )
    return Forest.from_arrow(
        trees.filter(col("model_id") == model_id).toArrow(), features
    )


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Arrow feature columns as a matrix of doubles with a row per feature and a column per reading."""
    return np.array([column.to_numpy() for column in columns], dtype=np.float64)


def to_arrow_list_array(matrix: np.ndarray) -> pa.Array:
    """A matrix with a row per reading as an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
