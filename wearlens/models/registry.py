"""File-based model registry: the current forest has a fixed path and earlier versions are timestamped backups."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wearlens import storage
from wearlens.domain import FEATURES
from wearlens.errors import InputError
from wearlens.models.forest import Forest, load_forest
from wearlens.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

CURRENT_NAME = "rf_model"
BACKUP_PREFIX = "rf_model_backup_"
# Sidecar file stored with each version's trees. Parquet readers skip files with a leading underscore.
INPUTS_FILE = "_inputs.json"


class SavedModel(NamedTuple):
    """A forest, including its feature names, and the imputation values used in training, if saved."""

    forest: Forest
    fill_values: Mapping[str, float] | None


class ModelRegistry:
    """Versioned forests in a single directory. Supports one writer at a time and never deletes anything."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.current_path = f"{folder}/{CURRENT_NAME}"

    def saved_paths(self) -> list[str]:
        """Return the paths of all saved versions, oldest first."""
        backups = storage.list_committed_writes(
            self.spark, self.folder, f"{BACKUP_PREFIX}*"
        )
        current = storage.list_committed_writes(self.spark, self.folder, CURRENT_NAME)
        sorted_backups = sorted(backups, key=lambda name: int(name.rpartition("_")[2]))
        return [f"{self.folder}/{name}" for name in (*sorted_backups, *current)]

    def publish(
        self,
        trees_df: DataFrame,
        features: Sequence[str] = FEATURES,
        fill_values: Mapping[str, float] | None = None,
    ) -> None:
        """Publish a forest as the current version, along with its input features and their fill values.

        The model is fully written to a staging path before any rename. A crash between the two renames leaves
        the previous forest as the latest backup, which ``load_current`` then returns.
        """
        staging_path = f"{self.folder}/_incoming_{uuid.uuid4().hex}"
        storage.write_parquet(
            trees_df.select("tree_id", "model_id", "nodes"), staging_path
        )
        inputs_json = json.dumps(
            {"features": features, "fill_values": fill_values}, indent=2
        )
        storage.write_text(self.spark, f"{staging_path}/{INPUTS_FILE}", inputs_json)
        existing_paths = self.saved_paths()
        if self.current_path in existing_paths:
            timestamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
            backup_path = (
                f"{self.folder}/{BACKUP_PREFIX}{timestamp}_{len(existing_paths)}"
            )
            storage.rename(self.spark, self.current_path, backup_path)
            log.info("Kept the previous model as %s", backup_path)
        storage.rename(self.spark, staging_path, self.current_path)

    def load_current(self) -> DataFrame:
        return self._read(self.saved_paths()[-1:])

    def load_all(self) -> DataFrame:
        return self._read(self.saved_paths())

    def load_model(self, model_id: int | None = None) -> SavedModel:
        """Load the model with the given id for scoring, defaulting to the current version."""
        trees_df = (
            self.load_current()
            if model_id is None
            else self.load_all().filter(f"model_id = {model_id}")
        )
        file_row = trees_df.selectExpr("_metadata.file_path").first()
        if not file_row:
            raise InputError(f"No saved model in {self.folder} has the id {model_id}")
        inputs_path = f"{self.folder}/{file_row.file_path.split('/')[-2]}/{INPUTS_FILE}"
        has_inputs_file = storage.exists(self.spark, inputs_path)
        inputs = (
            json.loads(storage.read_text(self.spark, inputs_path))
            if has_inputs_file
            else {}
        )
        return SavedModel(
            load_forest(trees_df, inputs.get("features", FEATURES)),
            inputs.get("fill_values"),
        )

    def next_model_id(self) -> int:
        """Return the highest saved ``model_id`` plus one, or 1 if the registry is empty."""
        return (
            self.load_all().selectExpr("max(model_id)").first()[0] + 1
            if self.saved_paths()
            else 1
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise InputError(f"No saved model in {self.folder}")
        return self.spark.read.schema(SCHEMAS["forest_trees"]).parquet(*paths)
