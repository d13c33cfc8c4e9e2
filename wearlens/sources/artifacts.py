"""Fault-tolerant readers for model run artifacts. Missing or malformed files are treated as absent.

All readers take a DataFrame with the ``run_artifacts`` schema, which has one row per file write.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from wearlens import storage
from wearlens.functions import csv_text, json_text
from wearlens.models.registry import ModelRegistry
from wearlens.runtime import create_local_dataframe
from wearlens.sources.tables import SCHEMAS

# Artifact file names, as recorded in the artifact log.
METRICS_FILE = "model_metrics.json"
FAIRNESS_FILE = "fairness_report.json"
LIME_FILE = "lime_meta.json"
SHAP_FILE = "shap_meta.json"
DRIFT_FILE = "drift_report.csv"
OVERSIGHT_FILE = "alert_logs.csv"
MODEL_FILE = "rf_model.pkl"
TREE_GRAPH_FILE = "model_decision_tree.dot"
TREE_IMAGE_FILE = "model_decision_tree.png"

JSON_FILES = (METRICS_FILE, FAIRNESS_FILE, LIME_FILE, SHAP_FILE)
CSV_FILES = (DRIFT_FILE, OVERSIGHT_FILE)
EXPECTED_FILES = (*JSON_FILES, *CSV_FILES, MODEL_FILE, TREE_GRAPH_FILE, TREE_IMAGE_FILE)

# Feature names used in the artifacts. The SHAP file uses a different name for the machine type.
FEATURE_HEADERS = {
    "type_code": "Type_encoded",
    "air_temp_k": "Air temperature [K]",
    "process_temp_k": "Process temperature [K]",
    "temp_diff": "Temp_diff",
    "rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "power_w": "Power [W]",
    "tool_wear_torque": "Tool_wear_Torque",
    "osf_risk": "OSF_risk",
}
SHAP_HEADERS = FEATURE_HEADERS | {"type_code": "Type (L/M/H)"}


class ArtifactReader(NamedTuple):
    """Reader for one artifact type. ``parse`` converts the file body to a value, or null if it is malformed."""

    file_name: str
    parse: Callable[[Column], Column]


def json_reader(file_name: str, schema: str) -> ArtifactReader:
    """Create a reader that parses the JSON fields declared in ``schema`` into a struct."""
    return ArtifactReader(
        file_name, lambda body: json_text.parse_json_object(body, schema)
    )


def _with_csv_rows(body: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return ``func(header, records)`` for valid CSV text, or null otherwise.

    Valid text has at least one record, no unclosed quote, and no record with more fields than the header.
    """

    def apply_if_valid(rows: Column) -> Column:
        max_fields = array_max(transform(rows, lambda row: size(row)))
        is_valid = (size(rows) > 1) & (max_fields == size(get(rows, 0)))
        return when(is_valid, func(get(rows, 0), F.slice(rows, 2, size(rows))))

    # Wrap the rows in a single-element array so Spark parses the text once, however often they are referenced.
    rows = array(transform(csv_text.records(body), csv_text.fields))
    return when(~csv_text.has_unclosed_quote(body), transform(rows, apply_if_valid)[0])


def csv_reader(file_name: str, columns: Mapping[str, str]) -> ArtifactReader:
    """Create a reader that parses CSV into ``header`` and ``records``.

    Each record is a struct defined by ``columns``, which maps header names to SQL types.
    """

    def build_table(header: Column, records: Column) -> Column:
        def cast_record(record: Column) -> Column:
            fields = {
                name: get(record, csv_text.header_index(header, name))
                for name in columns
            }
            return struct(
                *(
                    csv_text.cast_field(fields[name], dtype).alias(name)
                    for name, dtype in columns.items()
                )
            )

        return struct(
            header.alias("header"), transform(records, cast_record).alias("records")
        )

    return ArtifactReader(file_name, lambda body: _with_csv_rows(body, build_table))


def presence_reader(file_name: str) -> ArtifactReader:
    """Create a reader that only reports that the file was written."""
    return ArtifactReader(file_name, lambda body: lit(True))


def is_readable() -> Column:
    """Return whether the row's JSON or CSV body can be parsed, or null for other file types."""
    name, body = col("file_name"), col("body")
    return when(name.isin(*JSON_FILES), json_text.is_complete_json_object(body)).when(
        name.isin(*CSV_FILES),
        _with_csv_rows(body, lambda header, records: lit(True)).isNotNull(),
    )


def read_latest_artifacts(artifacts: DataFrame, **readers: ArtifactReader) -> DataFrame:
    """Return one row per run, with a column per reader holding the parsed content of the file's latest write.

    The latest write is used even if it is malformed. Bodies are parsed before the shuffle and aggregated per run on
    the map side, so only the declared fields are shuffled and a run with many writes does not cause skew.
    """
    name, body = col("file_name"), col("body")
    parsed = artifacts.filter(
        name.isin(*(reader.file_name for reader in readers.values()))
    ).select(
        "run_id",
        "artifact_id",
        "file_name",
        *(
            when(name == reader.file_name, reader.parse(body)).alias(key)
            for key, reader in readers.items()
        ),
    )
    return parsed.groupBy("run_id").agg(
        *(
            expr(
                f"max_by({key}, if(file_name = '{reader.file_name}', artifact_id, NULL)) AS {key}"
            )
            for key, reader in readers.items()
        )
    )


def read_run_folder(spark: SparkSession, folder: str, run_id: int = 1) -> DataFrame:
    """Read a run's output folder as artifact log rows. The saved model is listed with a null body."""
    paths = [f"{folder}/{name}" for name in (*JSON_FILES, *CSV_FILES, TREE_GRAPH_FILE)]
    paths = [path for path in paths if storage.exists(spark, path)]
    model_paths = ModelRegistry(spark, folder).saved_paths()[-1:]
    if not paths + model_paths:
        return create_local_dataframe(spark, [], SCHEMAS["run_artifacts"])
    is_model = "path LIKE '%.parquet'"
    return (
        spark.read.format("binaryFile")
        .load(paths + model_paths)
        .selectExpr(
            "xxhash64(path) AS artifact_id",
            f"bigint({run_id}) AS run_id",
            f"if({is_model}, '{MODEL_FILE}', substring_index(path, '/', -1)) AS file_name",
            "CAST(modificationTime AS timestamp_ntz) AS written_at",
            f"if({is_model}, NULL, make_valid_utf8(string(content))) AS body",
        )
        .dropDuplicates(["file_name"])
    )
