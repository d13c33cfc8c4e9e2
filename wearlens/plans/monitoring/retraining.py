"""Jobs that determine when each plant's model is, or was, due for retraining."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from wearlens.domain import LABEL, RETRAIN_EVERY_MONTHS
from wearlens.functions.columns import period_start
from wearlens.functions.labels import needs_retraining
from wearlens.functions.sensors import is_labelled
from wearlens.operators.features import build_unimputed_features
from wearlens.operators.retraining import replay_retraining_policy
from wearlens.reporting.sections import DRIFT_FLAGS_READER, drift_status
from wearlens.runtime import materialize
from wearlens.sources.artifacts import read_latest_artifacts
from wearlens.sources.tables import read_table

CHECK_DATE = date(2026, 1, 1)


def retraining_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retraining policy month by month for each plant.

    Retraining is triggered when more than 30% of the features drift from the plant's baseline month, or when the
    baseline is three months old. The retraining month becomes the new baseline.
    """
    readings = read_table(spark, data_dir, "sensor_readings").filter("ts IS NOT NULL")
    monthly_features = build_unimputed_features(
        readings.select("*", period_start("ts", "month")), "plant_id", "month_start"
    )
    return replay_retraining_policy(monthly_features, ["plant_id"])


def retraining_overdue(
    spark: SparkSession, data_dir: str, *, as_of: date = CHECK_DATE
) -> DataFrame:
    """Report whether each plant's model is due for retraining and how much new labelled data is available.

    ``due_reason`` is 'never_trained', 'drift' (based on the latest run's drift report), 'quarterly' or 'not_due'.
    """
    drift_reports = read_latest_artifacts(
        read_table(spark, data_dir, "run_artifacts"), drift=DRIFT_FLAGS_READER
    )
    # Materialize so that Spark has size statistics and broadcasts this side of the readings join only if it is small.
    latest_runs = materialize(
        read_table(spark, data_dir, "training_runs")
        .groupBy("plant_id")
        .agg(F.max(struct("started_at", "run_id")).alias("last"))
        .select("plant_id", "last.*")
        .join(
            drift_reports.select("run_id", drift_status().drift_pct.alias("drift_pct")),
            "run_id",
            "left",
        )
    )
    is_new = is_labelled() & expr(
        "ts > started_at OR (started_at IS NULL AND ts IS NOT NULL)"
    )
    # Grouping directly by the join key would reuse the join's partitioning and prevent Spark from splitting skewed
    # partitions. Old or unlabelled readings collapse into one null row per plant, which keeps the plant in the output.
    plant_id = expr("coalesce(trained_plant, plant_id) AS plant_id")
    new_label_counts = (
        read_table(spark, data_dir, "sensor_readings")
        .join(
            latest_runs.withColumnRenamed("plant_id", "trained_plant"),
            expr("plant_id = trained_plant"),
            "left",
        )
        .select(
            plant_id,
            *(when(is_new, col(name)).alias(name) for name in ("reading_id", LABEL)),
        )
        .distinct()
        .groupBy("plant_id")
        .agg(
            count("reading_id").alias("new_labelled"),
            F.sum(LABEL).alias("new_failures"),
        )
    )
    due_reason = (
        when(isnull("run_id"), "never_trained")
        .when(needs_retraining(col("drift_pct")), "drift")
        .when(
            expr(
                f"date(started_at) < add_months(DATE '{as_of}', -{RETRAIN_EVERY_MONTHS})"
            ),
            "quarterly",
        )
        .otherwise("not_due")
    )
    return (
        latest_runs.join(new_label_counts, "plant_id", "full")
        .fillna(0, ["new_labelled", "new_failures"])
        .select(
            "plant_id",
            col("run_id").alias("last_run_id"),
            col("started_at").alias("last_started_at"),
            "drift_pct",
            "new_labelled",
            "new_failures",
            due_reason.alias("due_reason"),
        )
    )
