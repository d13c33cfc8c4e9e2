"""Jobs that inspect and publish the stored random forest models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lead,
    lit,
    regexp_extract,
    size,
)

from wearlens.models import structure
from wearlens.models.forest import get_forest_node_counts
from wearlens.models.registry import CURRENT_NAME, ModelRegistry
from wearlens.runtime import resolve_output_dir
from wearlens.sources.tables import read_table


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impurity-based importance and rank of each feature in every stored forest."""
    return structure.impurity_importance(read_table(spark, data_dir, "forest_trees"))


def export_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored tree down to depth 5 as a human-readable node table.

    ``node_kind`` is 'leaf', 'split', or 'cut' where the tree is truncated at the depth limit.
    """
    return structure.describe_nodes(read_table(spark, data_dir, "forest_trees"))


def decision_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every root-to-leaf path in the stored forests into a decision rule over feature ranges."""
    return structure.leaf_rules(read_table(spark, data_dir, "forest_trees"))


def publish_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored forests to the model registry, oldest first, backing up each replaced version.

    Forests already in the registry are skipped. Returns one row per version, read back from the registry.
    """
    trees = read_table(spark, data_dir, "forest_trees")
    registry = ModelRegistry(spark, resolve_output_dir(spark, output_dir))
    published = (
        get_forest_node_counts(registry.load_all()) if registry.saved_paths() else {}
    )
    for model_id in get_forest_node_counts(trees):
        if model_id not in published:
            registry.publish(trees.filter(col("model_id") == model_id))
    saved_name = regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)
    return (
        registry.load_all()
        .groupBy("model_id", saved_name.alias("saved_name"))
        .agg(count("*").alias("tree_count"), F.sum(size("nodes")).alias("node_count"))
        .select(
            "model_id",
            expr(
                f"if(saved_name = '{CURRENT_NAME}', 'current', 'backup') AS model_role"
            ),
            lead("model_id").over(Window.orderBy("model_id")).alias("replaced_by"),
            "tree_count",
            "node_count",
            concat(lit(f"{registry.folder}/"), "saved_name").alias("saved_path"),
        )
    )
