"""End-to-end model pipeline runs."""

from pyspark.sql import DataFrame, SparkSession

from wearlens import model_run
from wearlens.domain import FEATURES
from wearlens.models.training import STANDARD_FOREST, ForestSettings
from wearlens.sources.run_folder import RunFolder
from wearlens.sources.sensor_files import validate_files
from wearlens.sources.tables import read_table


def train_and_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Prepare the stored readings, train a forest, explain it, test for drift and audit fairness.

    Returns each stage's status, result size and artifact. The run raises an error if preparation or training
    fails, but continues if a later stage fails. A rerun overwrites the artifacts and backs up the model.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return model_run.train_and_audit(
        readings, RunFolder(spark, output_dir), (*FEATURES, "machine_type"), settings
    )


def full_run_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Ingest sensor CSV files, then train, explain and audit a model and write its compliance report.

    Returns one row of summary metrics, read back from the written artifacts. No report is written if loading
    or training fails.
    """
    validated_lines = validate_files(read_table(spark, data_dir, "sensor_files"))
    return model_run.run_from_files(
        validated_lines, RunFolder(spark, output_dir), settings
    )
