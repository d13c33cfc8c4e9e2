"""Loaders for the two inputs most jobs need: the features and the model."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wearlens.models.forest import Forest, load_forest
from wearlens.models.registry import ModelRegistry, SavedModel
from wearlens.operators.features import FeatureSet, StoredFeatures
from wearlens.runtime import run_concurrently
from wearlens.sources.outputs import read_output
from wearlens.sources.tables import read_table
from wearlens.stages import FEATURE_TABLE


def feature_set(
    spark: SparkSession, data_dir: str, *extra_cols: str, splits: Sequence[str] = ()
) -> FeatureSet:
    """Build a ``FeatureSet`` from the ``sensor_readings`` table, passing ``extra_cols`` through."""
    return FeatureSet(
        read_table(spark, data_dir, "sensor_readings"), extra_cols, splits=splits
    )


def load_prepared_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None,
    splits: Sequence[str] = (),
) -> FeatureSet:
    """Load the features that ``prepare_features`` or a full run wrote to ``features_dir``, or build them if it is unset."""
    if features_dir:
        return StoredFeatures(read_output(spark, f"{features_dir}/{FEATURE_TABLE}"))
    return feature_set(spark, data_dir, splits=splits)


def load_current_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> SavedModel:
    """Load the model saved in ``model_dir`` if given, otherwise the current forest from the ``forest_trees`` table."""
    if model_dir:
        return ModelRegistry(spark, model_dir).load_model()
    return SavedModel(
        load_forest(read_table(spark, data_dir, "forest_trees")), fill_values=None
    )


def load_features_and_forest(
    spark: SparkSession, data_dir: str, *extra_cols: str, model_dir: str | None = None
) -> tuple[FeatureSet, Forest]:
    """Load the features and the forest. A saved model supplies its own fill values, which avoids computing medians."""
    if model_dir:
        forest, fill_values = load_current_model(spark, data_dir, model_dir)
        return (
            FeatureSet(
                read_table(spark, data_dir, "sensor_readings"), extra_cols, fill_values
            ),
            forest,
        )
    features, model = run_concurrently(
        spark,
        lambda: feature_set(spark, data_dir, *extra_cols),
        lambda: load_current_model(spark, data_dir),
    )
    return features, model.forest


def load_prepared_inputs(
    spark: SparkSession, data_dir: str, features_dir: str | None
) -> tuple[FeatureSet, Forest]:
    """Load the features (see ``load_prepared_features``) and the current forest concurrently."""
    features, model = run_concurrently(
        spark,
        lambda: load_prepared_features(spark, data_dir, features_dir),
        lambda: load_current_model(spark, data_dir),
    )
    return features, model.forest
