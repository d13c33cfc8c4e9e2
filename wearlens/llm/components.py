"""Distributed connected components, using union-find within bounded partitions and graph contraction across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, min_by

from wearlens.llm.hashing import mix64
from wearlens.runtime import materialize

LINKS_PER_TASK = 200_000


def find_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and their roots. A component's root is its node with the smallest hash."""
    endpoints = np.concatenate([left, right])
    _, first_indices, node_indices = np.unique(
        mix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    (src, dst), parent = node_indices.reshape(2, -1), np.arange(len(first_indices))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return endpoints[first_indices], endpoints[first_indices][parent]


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_roots(edges["one"].to_numpy(), edges["other"].to_numpy())
        yield pa.record_batch(
            {
                "node": nodes,
                "local_root": roots,
                "seniority": mix64(roots).view(np.int64),
            }
        )


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its component ``root`` from materialized edges with long columns ``one`` and ``other``.

    Edges are partitioned evenly regardless of their endpoints, so high-degree nodes cause no skew. Each task finds
    its local components. Conflicting local roots of a node are then connected to form the contracted graph for the
    next pass. Roots are chosen in hash order so that long chains shrink geometrically with each pass.
    """
    num_edges = edges_df.count()
    if not num_edges:
        return edges_df.selectExpr("one AS node", "other AS root")
    partitioned_df = edges_df.repartition(-(-num_edges // links_per_task))
    local_df = partitioned_df.mapInArrow(
        _find_local_roots, "node long, local_root long, seniority long"
    )
    # A node has one row for each partition it appears in.
    min_hash_root = min_by("local_root", "seniority").over(Window.partitionBy("node"))
    local_df = materialize(
        local_df.select("node", "local_root", min_hash_root.alias("parent")).distinct()
    )
    root_edges_df = (
        local_df.filter("local_root != parent")
        .selectExpr("local_root AS one", "parent AS other")
        .distinct()
    )
    merged_df = connected_components(
        materialize(root_edges_df), links_per_task
    ).withColumnRenamed("node", "parent")
    members_df = local_df.filter("local_root = parent").join(
        merged_df.hint("merge"), "parent", "left"
    )
    return materialize(
        members_df.select("node", coalesce("root", "parent").alias("root"))
    )
