"""Flatten stored trees into tables of nodes, rules and feature importances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wearlens.domain import CLASS_NAMES, FEATURES
from wearlens.functions.columns import feature_rank, string_array_literal

MAX_DISPLAY_DEPTH = 5


def _node_weight_sql(node: str) -> str:
    return f"({node}.weight_ok + {node}.weight_failure)"


def _failure_fraction_sql(node: str) -> str:
    return f"({node}.weight_failure / {_node_weight_sql(node)})"


def _gini_sql(node: str) -> str:
    return f"(2 * {_failure_fraction_sql(node)} * (1 - {_failure_fraction_sql(node)}))"


def node_paths(trees_df: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Return one row per node with ``node_no``, ``depth``, the stored ``node``, ``root_samples`` and its path.

    ``path`` lists the node numbers from the root to the node, and ``turns`` the split decisions along that path.
    """
    last_node_sql = "nodes[element_at(path, -1)]"
    next_level_sql = f"""flatten(transform(
        filter(walk.level, path -> {last_node_sql}.feature IS NOT NULL),
        path -> transform(array({last_node_sql}.left_child, {last_node_sql}.right_child), child -> concat(path, array(child)))))"""
    # A full binary tree with n nodes has a depth of at most n / 2.
    num_levels = "int(size(nodes) DIV 2)" if max_depth is None else max_depth
    paths_sql = f"""aggregate(
        array_repeat(0, {num_levels}),
        CAST((array(), array(array(0))) AS struct<above: array<array<int>>, level: array<array<int>>>),
        (walk, _) -> if(size(walk.level) = 0, walk,
                        named_struct('above', concat(walk.above, walk.level), 'level', {next_level_sql})),
        walk -> concat(walk.above, walk.level))"""
    decisions_sql = """transform(slice(path, 1, size(path) - 1), (step, i) -> named_struct(
        'feature', nodes[step].feature, 'threshold', nodes[step].threshold,
        'went_left', nodes[step].left_child = path[i + 1]))"""
    return trees_df.selectExpr(
        "tree_id",
        "model_id",
        f"""inline(transform({paths_sql}, path -> named_struct(
            'node_no', element_at(path, -1), 'depth', size(path) - 1, 'node', {last_node_sql},
            'root_samples', nodes[0].samples, 'path', path, 'turns', {decisions_sql})))""",
    )


def describe_nodes(
    trees_df: DataFrame, max_depth: int = MAX_DISPLAY_DEPTH
) -> DataFrame:
    """Return the split, impurity, sample fraction and majority class of each node down to ``max_depth``."""
    return node_paths(trees_df, max_depth).selectExpr(
        "tree_id",
        "node_no",
        "model_id",
        "try_element_at(path, -2) AS parent_no",
        "depth",
        f"CASE WHEN node.feature IS NULL THEN 'leaf' WHEN depth = {max_depth} THEN 'cut' ELSE 'split' END"
        " AS node_kind",
        "node.feature",
        "node.threshold",
        f"{_gini_sql('node')} AS gini",
        "node.samples / root_samples AS sample_share",
        f"{_failure_fraction_sql('node')} AS failure_share",
        f"{string_array_literal(CLASS_NAMES)}[int(node.weight_failure > node.weight_ok)] AS majority_class",
    )


def leaf_rules(trees_df: DataFrame) -> DataFrame:
    """Return the range ``lower_bound < value <= upper_bound`` for each leaf and each feature on its path."""
    return (
        node_paths(trees_df)
        .filter("node.feature IS NULL")
        .selectExpr("tree_id", "node_no", "model_id", "depth", "node", "inline(turns)")
        .groupBy("tree_id", "node_no", "feature", "model_id")
        .agg(
            expr("max(threshold) FILTER (WHERE NOT went_left) AS lower_bound"),
            expr("min(threshold) FILTER (WHERE went_left) AS upper_bound"),
            expr("max(depth) AS depth"),
            expr(f"max({_failure_fraction_sql('node')}) AS failure_share"),
            expr("max(node.samples) AS samples"),
        )
    )


def impurity_importance(
    trees_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute Gini importance (mean normalized gain across trees), split count and rank per forest and feature."""

    def weighted_gini_sql(node: str) -> str:
        return f"{_node_weight_sql(node)} * {_gini_sql(node)}"

    children_sql = f"{weighted_gini_sql('nodes[node.left_child]')} - {weighted_gini_sql('nodes[node.right_child]')}"
    splits_sql = "filter(nodes, node -> node.feature = name)"
    gains_df = trees_df.selectExpr(
        "model_id",
        "tree_id",
        f"""inline(transform({string_array_literal(features)}, name -> named_struct(
            'feature', name, 'splits', size({splits_sql}), 'root_weight', {_node_weight_sql("nodes[0]")},
            'gain', aggregate({splits_sql}, 0D, (total, node) -> total + ({weighted_gini_sql("node")} - {children_sql})))))""",
    )
    # A tree whose total gain is only floating-point noise gets null shares, which excludes it from the mean.
    tree_gain_sql = "sum(gain) OVER (PARTITION BY model_id, tree_id)"
    return (
        gains_df.selectExpr(
            "*",
            f"CASE WHEN {tree_gain_sql} > 1e-14 * root_weight THEN gain / {tree_gain_sql} END share",
        )
        .groupBy("model_id", "feature")
        .agg(
            expr("coalesce(avg(share), 0D) AS importance"),
            F.sum("splits").alias("split_count"),
        )
        .withColumn("rank_no", feature_rank("importance", ["model_id"]))
    )
