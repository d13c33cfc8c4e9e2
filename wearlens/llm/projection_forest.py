"""Random projection forest for vector search, using one priority queue shared by all trees.

Each tree splits at the median along one random direction per level, and its directions are mutually orthogonal.
Maximum inner product search is reduced to nearest neighbour search by adding a coordinate that maps all vectors
onto a sphere, where the vector nearest to a query has the largest inner product (Bachrach et al., 2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Random projection trees stored in binary heap layout.

    Node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``. Leaf ids are consecutive across trees.
    """

    directions: np.ndarray
    """Projection directions, indexed by (tree, level, coordinate)."""
    thresholds: np.ndarray
    """Split thresholds, indexed by (tree, node)."""
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, n_trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        rng = np.random.default_rng(seed)
        dim = sample.shape[1] + 1
        bases = [
            np.linalg.qr(rng.normal(size=(dim, min(dim, n_trees * depth + 1))))[0].T
            for _ in range(n_trees * depth // dim + 1)
        ]
        directions = np.concatenate(bases)[: n_trees * depth].reshape(
            n_trees, depth, dim
        )
        forest = cls(directions, np.zeros((n_trees, 1 << depth)), radius)
        for projections, thresholds in zip(
            forest._heights(sample).transpose(1, 2, 0), forest.thresholds
        ):
            nodes = np.ones(len(sample), np.int64)
            for values in projections:
                order = np.lexsort((values, nodes))
                node_ids, starts, counts = np.unique(
                    nodes[order], return_index=True, return_counts=True
                )
                thresholds[node_ids] = (
                    values[order[starts + (counts - 1) // 2]]
                    + values[order[starts + counts // 2]]
                ) / 2
                nodes = 2 * nodes + (values > thresholds[nodes])
        return forest

    @property
    def leaves_per_tree(self) -> int:
        return self.thresholds.shape[1]

    def _heights(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere and project them onto each direction.

        Rounding gives identical vectors the same projections regardless of their batch.
        """
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.tensordot(
            np.column_stack([scaled, extra_coord]), self.directions, (1, 2)
        ).round(7)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        tree_ids = np.arange(len(self.thresholds))
        nodes = np.ones((len(vectors), len(tree_ids)), np.int64)
        for projections in self._heights(vectors).transpose(2, 0, 1):
            nodes = 2 * nodes + (projections > self.thresholds[tree_ids, nodes])
        return nodes + (tree_ids - 1) * self.leaves_per_tree

    def searches(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Return one iterator per query over the leaf ids of all trees, nearest first."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        normalised = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True) * self.radius
        )
        thresholds = self.thresholds.tolist()
        return (
            _nearest_leaves(projections.tolist(), thresholds)
            for projections in self._heights(normalised)
        )


def _nearest_leaves(
    projections: list[list[float]], thresholds: list[list[float]]
) -> Iterator[int]:
    """Yield leaf ids best-first, prioritising unvisited branches by squared distance from the query to their cell."""
    first_leaf = len(thresholds[0])
    queue = [(0.0, tree, 1) for tree in range(len(thresholds))]
    while queue:
        distance, tree, node = heapq.heappop(queue)
        while node < first_leaf:
            margin = projections[tree][node.bit_length() - 1] - thresholds[tree][node]
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
        yield node + (tree - 1) * first_leaf
