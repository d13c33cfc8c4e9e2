"""Streaming jobs for machine monitoring: predicted failures, limit violations and current wear."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from wearlens.domain import BASELINE_END, LABEL
from wearlens.functions.sensors import (
    RULE_FLAGS,
    RULE_LABELS,
    missing_feature_count,
    with_features,
    with_rule_flags,
)
from wearlens.models.scoring import score
from wearlens.operators.features import FeatureSet, impute_features
from wearlens.plans.inputs import load_current_model
from wearlens.runtime import resolve_output_dir
from wearlens.sources.outputs import OutputTable
from wearlens.sources.run_folder import RunFolder
from wearlens.sources.tables import read_table
from wearlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    append_stream,
    upsert_stream,
    stream_table,
)

FILL_VALUES_FILE = "fill_values.json"

_STATUS_DEFAULTS = {
    # Otherwise Spark runs both aggregations and their merge in the same tasks, which increases per-task memory use.
    "spark.sql.unionOutputPartitioning": "false",
    # Every partition has three state stores, each of which would preallocate 4 MB of disk even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
    baseline_end: date = BASELINE_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Score readings with the current forest as they arrive, and append each predicted failure to ``alerts``.

    Missing features are imputed with the fill values saved with the model in ``model_dir``, falling back to values
    computed from the readings before ``baseline_end``. The fallback values are persisted on the first run, so a
    reading's score does not depend on its arrival time. Streaming state holds only the reading IDs of alerts.
    """
    run_folder = RunFolder(spark, output_dir)
    forest, saved_fill_values = load_current_model(spark, data_dir, model_dir)
    fill_values = saved_fill_values or run_folder.read_json(FILL_VALUES_FILE)
    if not fill_values:
        baseline_df = read_table(spark, data_dir, "sensor_readings").filter(
            f"ts < TIMESTAMP_NTZ '{baseline_end}'"
        )
        fill_values = FeatureSet(baseline_df).fill_values
        run_folder.write_json(FILL_VALUES_FILE, fill_values)

    unimputed_df = with_features(stream_table(spark, data_dir, "sensor_readings", pace))
    imputed_df = impute_features(
        unimputed_df.withColumn("filled_features", missing_feature_count()), fill_values
    )
    alerts_df = (
        score(imputed_df, forest)
        .filter("predicted = 1")
        .select(
            "reading_id",
            "machine_id",
            "plant_id",
            "ts",
            "failure_prob",
            "filled_features",
        )
        .dropDuplicates(["reading_id"])
    )
    return append_stream(alerts_df, run_folder.path("alerts"), pace)


def stream_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Count physical limit violations per plant and day in ``daily_rule_alerts``, including late readings."""
    keys = ["plant_id", "reading_day"]
    readings_df = stream_table(spark, data_dir, "sensor_readings", pace).filter(
        "ts IS NOT NULL"
    )
    flagged_df = with_rule_flags(readings_df).withColumn(
        "reading_day", expr("date(ts)")
    )
    deduplicated_df = flagged_df.select(
        *keys, "reading_id", *RULE_FLAGS
    ).dropDuplicates(["reading_id"])
    # Streaming does not support distinct aggregations, so deduplicate to one alert per machine and day, then count.
    alerted_machines_df = (
        flagged_df.filter("any_rule")
        .select(*keys, "machine_id")
        .dropDuplicates([*keys, "machine_id"])
    )
    daily_counts_df = (
        deduplicated_df.unionByName(alerted_machines_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("reading_id").alias("readings"),
            *(expr(f"count_if({rule}_rule) AS {rule}_alerts") for rule in RULE_LABELS),
            count("machine_id").alias("machines_alerted"),
        )
    )
    table = OutputTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/daily_rule_alerts",
        daily_counts_df.schema,
        keys,
    )
    return upsert_stream(daily_counts_df, table, pace)


def stream_machine_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each machine's latest wear, overstrain risk and failure history into ``machine_status``.

    A late reading is counted, but never overwrites a newer one. Only the counts need deduplication. Duplicates
    cannot change a maximum, so timestamps and sensor values are pre-aggregated per machine before the shuffle.
    """
    readings_df = stream_table(spark, data_dir, "sensor_readings", pace).filter(
        "ts IS NOT NULL"
    )
    features_df = with_features(readings_df.withColumn("wear", col("tool_wear_min")))
    counts_df = (
        features_df.select("reading_id", "machine_id", LABEL)
        .dropDuplicates(["reading_id"])
        .groupBy("machine_id")
        .agg(count("*").alias("readings"), expr(f"count_if({LABEL} = 1) AS failures"))
    )
    latest_df = (
        features_df.groupBy("machine_id")
        .agg(
            expr(f"max(if({LABEL} = 1, ts, NULL)) AS last_failure_ts"),
            F.max(struct("ts", "reading_id", "wear", "osf_risk")).alias("newest"),
        )
        .selectExpr(
            "* EXCEPT (newest)",
            "newest.reading_id AS last_reading_id",
            "newest.ts AS last_ts",
            "newest.wear AS tool_wear_min",
            "newest.osf_risk",
            "newest.osf_risk > 1 AS at_risk",
        )
    )
    partial_status_df = counts_df.unionByName(latest_df, allowMissingColumns=True)
    table = OutputTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/machine_status",
        partial_status_df.schema,
        ["machine_id"],
    )

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        merge_exprs = (
            F.max(name).alias(name) for name in batch_df.drop("machine_id").columns
        )
        status_df = (
            batch_df.repartition("machine_id").groupBy("machine_id").agg(*merge_exprs)
        )
        # Null counts mean the machine had only duplicates in this batch, so leave its existing row unchanged.
        table.upsert(status_df.filter("readings IS NOT NULL"), batch_id)

    return upsert_stream(
        partial_status_df, table, pace, upsert_status, _STATUS_DEFAULTS
    )
