"""Input tables. Each is stored in the data folder as ``<name>.parquet``, either a single file or a directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import dense_rank, lead, lit, row_number

from wearlens.errors import InputError

NODES_TYPE = """array<struct<feature: string, threshold: double, left_child: int, right_child: int,
                             samples: bigint, weight_ok: double, weight_failure: double>>"""

SCHEMAS = {
    "sensor_readings": """
        reading_id bigint, machine_id bigint, plant_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        machine_type string, air_temp_k double, process_temp_k double, rpm bigint, torque_nm double,
        tool_wear_min bigint, machine_failure int, twf int, hdf int, pwf int, osf int, rnf int""",
    "sensor_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, body string",
    "forest_trees": f"tree_id bigint, model_id bigint, nodes {NODES_TYPE}",
    "prediction_log": """
        prediction_id bigint, reading_id bigint, model_tag string, scored_at timestamp_ntz,
        failure_prob double""",
    "oversight_log": """
        entry_id bigint, reading_id bigint, logged_at timestamp_ntz, review_action string, reason string,
        model_prediction string, human_decision string""",
    "training_runs": "run_id bigint, plant_id bigint, started_at timestamp_ntz",
    "run_artifacts": """
        artifact_id bigint, run_id bigint, file_name string, written_at timestamp_ntz, body string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its stored schema, so missing columns are detected instead of being read as null."""
    try:
        return spark.read.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"Table {name} not found in {data_dir}") from error
        raise


def deduplicate(
    df: DataFrame, key: str, *columns: Column | str, join_on: str | None = None
) -> DataFrame:
    """Return one row per key with the given columns. Rows that share a key must be exact duplicates.

    Duplicates match in every column, so ``distinct`` is enough. It runs as a hash aggregate that removes
    duplicates before the shuffle, and a downstream join on the key can still use adaptive skew handling.

    With ``join_on``, deduplication shares the shuffle and sort that a downstream join on that column already needs.
    All rows with the same join key then go to one task, so the column must not be heavily skewed.
    """
    rows = df.select(key, *columns)
    if join_on is None:
        return rows.distinct()
    window = Window.partitionBy(join_on, *rows.drop(join_on).columns).orderBy(key)
    return (
        rows.repartition(join_on)
        .withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def count_distinct_keys(
    df: DataFrame, key: str, *columns: Column | str, join_on: str | None = None
) -> DataFrame:
    """Return the ``count`` of distinct keys for each combination of the given columns.

    ``join_on`` must be one of these columns and works as in ``deduplicate``.
    """
    if join_on is None:
        deduplicated = deduplicate(df, key, *columns)
        return deduplicated.groupBy(*deduplicated.columns[1:]).count()
    rows = df.select(key, *columns)
    window = Window.partitionBy(join_on, *rows.drop(key, join_on).columns).orderBy(key)
    # Duplicates share a dense rank, so the rank of a group's last row equals its distinct key count.
    ranks = {
        "count": dense_rank().over(window).cast("long"),
        "_is_last": lead(lit(False), 1, True).over(window),
    }
    return (
        rows.repartition(join_on)
        .withColumns(ranks)
        .filter("_is_last")
        .drop(key, "_is_last")
    )
