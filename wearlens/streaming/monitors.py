"""Streaming jobs for model monitoring: drift, false negatives, pending approvals and the dashboard."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wearlens.domain import BASELINE_END, FEATURES, LABEL, MAX_FNR, SENSORS
from wearlens.functions.columns import period_start
from wearlens.functions.labels import drift_traffic_light, needs_retraining
from wearlens.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    rate,
    rate_columns,
    sum_columns,
)
from wearlens.functions.sensors import has_known_type, is_labelled, with_features
from wearlens.operators.drift import detect_drift_against_baseline, value_counts
from wearlens.operators.evaluation import filter_valid_predictions
from wearlens.operators.features import build_unimputed_features
from wearlens.operators.oversight import ACTIONS, action_group, is_alert
from wearlens.reporting.dashboard import PAGE_READERS, run_health
from wearlens.runtime import checkpoint, resolve_output_dir
from wearlens.sources.artifacts import read_latest_artifacts
from wearlens.sources.outputs import OutputTable
from wearlens.sources.tables import read_table
from wearlens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    upsert_stream,
    prune_to_batch_id_ranges,
    reusing_batch,
    stream_table,
)

VALUE_COUNTS_SCHEMA = "feature string, value double, count bigint"
WEEKLY_DRIFT_SCHEMA = """week_start date, readings bigint, monitored int, drifted_features array<string>,
                         max_ks double, drift_pct double, light string, retrain boolean"""
WEEKLY_FAIRNESS_SCHEMA = """
    model_tag string, week_start date, machine_type string, tp bigint, fp bigint, fn bigint, tn bigint,
    false_negative_rate double, false_positive_rate double, predicted_failure_rate double, fnr_alert boolean"""
PLANT_HEALTH_SCHEMA = """
    plant_id bigint, run_id bigint, started_at timestamp_ntz, accuracy double, overall_recall double,
    model_state string, explain_state string, drift_state string, fairness_state string, runs_with_data bigint"""


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
    baseline_end: date = BASELINE_END,
) -> DataFrame:
    """Detect weekly feature drift against a baseline, and flag in ``weekly_drift`` when retraining is needed.

    Readings before ``baseline_end`` are persisted as value counts on the first run. Weekly value counts are
    appended as data arrives, and drift is recomputed only for the weeks affected by a batch.
    """
    output_root = resolve_output_dir(spark, output_dir)
    baseline_table = OutputTable(
        spark, f"{output_root}/baseline_counts", VALUE_COUNTS_SCHEMA
    )
    weekly_counts_table = OutputTable(
        spark,
        f"{output_root}/weekly_counts",
        f"period int, {VALUE_COUNTS_SCHEMA}",
        sorted_by="period",
    )
    drift_table = OutputTable(
        spark, f"{output_root}/weekly_drift", WEEKLY_DRIFT_SCHEMA, ["week_start"]
    )
    in_baseline = expr(f"ts < TIMESTAMP_NTZ '{baseline_end}'")
    first_monday = f"DATE '{baseline_end - timedelta(baseline_end.weekday())}'"
    if not baseline_table.exists():
        baseline_df = build_unimputed_features(
            read_table(spark, data_dir, "sensor_readings").filter(in_baseline)
        )
        baseline_table.replace(value_counts(baseline_df, [], FEATURES))

    def upsert_weekly_drift(readings_df: DataFrame, batch_id: int) -> None:
        new_counts_df = weekly_counts_table.append(
            value_counts(with_features(readings_df), ["period"], FEATURES), batch_id
        )
        affected_weeks = [
            row.period for row in new_counts_df.select("period").distinct().collect()
        ]
        drift_pct = col("drift_pct")
        drift_df = (
            detect_drift_against_baseline(
                baseline_table.read(),
                weekly_counts_table.read().filter(col("period").isin(affected_weeks)),
            )
            .groupBy(expr(f"date_add({first_monday}, 7 * period) AS week_start"))
            .agg(
                # The overstrain risk is never null, so its count equals the number of readings.
                F.max("recent_count").alias("readings"),
                expr("int(count(*)) AS monitored"),
                expr(
                    "sort_array(collect_list(feature) FILTER (WHERE drift_detected)) AS drifted_features"
                ),
                F.max("ks_statistic").alias("max_ks"),
                expr("100 * count_if(drift_detected) / count(*) AS drift_pct"),
            )
            .withColumns(
                {
                    "light": drift_traffic_light(drift_pct),
                    "retrain": needs_retraining(drift_pct),
                }
            )
        )
        drift_table.upsert(drift_df, batch_id)

    week_index_expr = f"int(datediff(date(ts), {first_monday}) DIV 7) AS period"
    new_readings_df = (
        stream_table(spark, data_dir, "sensor_readings", pace)
        .filter(~in_baseline)
        .selectExpr("reading_id", "machine_type", *SENSORS, week_index_expr)
        .dropDuplicates(["reading_id"])
    )
    return upsert_stream(new_readings_df, drift_table, pace, upsert_weekly_drift)


def stream_fairness_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Join incoming predictions to incoming labels, and track false negatives in ``weekly_fairness``.

    Either side may arrive first, with no bound on the delay. A stream-stream join would hold all predictions
    for a reading in a single task's state. Instead, predictions are pre-aggregated to counts per reading, and
    only those without a label yet are stored.
    """
    keys = ["model_tag", "week_start", "machine_type"]
    predictions_df = (
        filter_valid_predictions(stream_table(spark, data_dir, "prediction_log", pace))
        .select(
            "prediction_id",
            "reading_id",
            "model_tag",
            period_start("scored_at", "week"),
            "predicted",
        )
        .dropDuplicates(["prediction_id"])
        .drop("prediction_id")
    )
    labels_df = (
        stream_table(spark, data_dir, "sensor_readings", pace)
        .filter(is_labelled() & has_known_type())
        .select("reading_id", "machine_type", LABEL)
        .dropDuplicates(["reading_id"])
    )
    output_root = resolve_output_dir(spark, output_dir)
    labels_table = OutputTable(
        spark, f"{output_root}/arrived_labels", labels_df.schema, sorted_by="reading_id"
    )
    prediction_counts_schema = f"{predictions_df.schema.toDDL()}, count bigint"
    unmatched_table = OutputTable(
        spark,
        f"{output_root}/early_predictions",
        prediction_counts_schema,
        sorted_by="reading_id",
    )
    fairness_table = OutputTable(
        spark, f"{output_root}/weekly_fairness", WEEKLY_FAIRNESS_SCHEMA, keys
    )

    @reusing_batch
    def upsert_weekly_fairness(events_df: DataFrame, batch_id: int) -> None:
        new_labels_df = labels_table.append(
            events_df.filter(isnotnull(LABEL)), batch_id
        )
        new_predictions_df = events_df.filter(isnull(LABEL))
        prediction_counts_df = new_predictions_df.groupBy(
            *predictions_df.columns
        ).count()
        joined_df = checkpoint(
            prediction_counts_df.join(
                prune_to_batch_id_ranges(labels_table.read(), new_predictions_df),
                "reading_id",
                "left",
            )
        )
        unmatched_table.append(joined_df.filter(isnull(LABEL)), batch_id)
        # Labels are deduplicated upstream, so no stored prediction is matched twice.
        late_matches_df = prune_to_batch_id_ranges(
            unmatched_table.read(before=batch_id), new_labels_df
        ).join(new_labels_df, "reading_id")
        matched_df = joined_df.filter(isnotnull(LABEL)).unionByName(late_matches_df)
        previous_counts_df = fairness_table.read(before=batch_id).selectExpr(
            *keys, *CONFUSION_CELLS, "false"
        )
        updated_df = (
            matched_df.groupBy(*keys)
            .agg(*confusion_counts(weight="count"), lit(True).alias("touched"))
            .union(previous_counts_df)
            .groupBy(*keys)
            .agg(*sum_columns(*CONFUSION_CELLS), bool_or("touched").alias("touched"))
            .filter("touched")
            .select(
                "*",
                *rate_columns(
                    "false_negative_rate",
                    "false_positive_rate",
                    "predicted_failure_rate",
                ),
            )
            .withColumn("fnr_alert", rate("false_negative_rate") > MAX_FNR)
        )
        fairness_table.upsert(updated_df, batch_id)

    return upsert_stream(
        predictions_df.unionByName(labels_df, allowMissingColumns=True),
        fairness_table,
        pace,
        upsert_weekly_fairness,
    )


def stream_pending_approvals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``approval_queue``, the failure predictions awaiting a human decision.

    A prediction is resolved by an approval or override for the same reading logged at or after its scoring time,
    regardless of arrival order. Only the latest decision per reading is therefore needed.
    """
    alerts_df = (
        stream_table(spark, data_dir, "prediction_log", pace)
        .filter(is_alert())
        .dropDuplicates(["prediction_id"])
    )
    decisions_df = (
        stream_table(spark, data_dir, "oversight_log", pace)
        .filter(action_group().isin(*ACTIONS) & isnotnull("reading_id"))
        .select("reading_id", "logged_at")
    )
    output_root = resolve_output_dir(spark, output_dir)
    decisions_table = OutputTable(
        spark, f"{output_root}/decisions", decisions_df.schema, sorted_by="reading_id"
    )
    queue_table = OutputTable(
        spark, f"{output_root}/approval_queue", alerts_df.schema, ["prediction_id"]
    )

    def get_latest_decisions(df: DataFrame) -> DataFrame:
        return df.groupBy("reading_id").agg(F.max("logged_at").alias("logged_at"))

    @reusing_batch
    def update_queue(events_df: DataFrame, batch_id: int) -> None:
        new_decisions_df = decisions_table.append(
            get_latest_decisions(events_df.filter("prediction_id IS NULL")), batch_id
        )
        new_alerts_df = events_df.filter("prediction_id IS NOT NULL").drop("logged_at")
        latest_decisions_df = checkpoint(
            get_latest_decisions(
                prune_to_batch_id_ranges(decisions_table.read(), new_alerts_df)
            )
        )
        # A join uses the session config of its left side, and a micro-batch's config disables AQE skew join handling.
        pending_df = latest_decisions_df.join(
            new_alerts_df, "reading_id", "right"
        ).filter("(logged_at >= scored_at) IS NOT TRUE")
        resolved_df = (
            queue_table.read(before=batch_id)
            .join(new_decisions_df, "reading_id")
            .filter("logged_at >= scored_at")
        )
        queue_table.upsert(pending_df, batch_id, removed=resolved_df)

    return upsert_stream(
        alerts_df.unionByName(decisions_df, allowMissingColumns=True),
        queue_table,
        pace,
        update_queue,
    )


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh ``plant_health`` with the metrics of each plant's latest run with data, as run artifacts arrive.

    Streaming state holds a few metrics from the latest version of each artifact. A corrupt overwrite can leave a
    run without data; the plant then falls back to an earlier run, or is deleted from the table if there is none.
    """
    health_df = run_health(
        read_latest_artifacts(
            stream_table(spark, data_dir, "run_artifacts", pace), **PAGE_READERS
        )
    )
    output_root = resolve_output_dir(spark, output_dir)
    run_health_table = OutputTable(
        spark, f"{output_root}/live_run_health", health_df.schema, ["run_id"]
    )
    plant_health_table = OutputTable(
        spark, f"{output_root}/plant_health", PLANT_HEALTH_SCHEMA, ["plant_id"]
    )

    def refresh_plant_health(batch_df: DataFrame, batch_id: int) -> None:
        changed_runs_df = checkpoint(batch_df)
        run_health_table.upsert(changed_runs_df, batch_id)
        training_runs_df = read_table(spark, data_dir, "training_runs")
        affected_plants_df = (
            training_runs_df.join(changed_runs_df, "run_id", "left_semi")
            .select("plant_id")
            .distinct()
        )
        plant_health_df = checkpoint(
            training_runs_df.join(affected_plants_df, "plant_id", "left_semi")
            .join(run_health_table.read(), "run_id")
            .groupBy("plant_id")
            .agg(
                F.max(
                    when(col("has_data"), struct("started_at", *health_df.columns))
                ).alias("latest"),
                count_if("has_data").alias("runs_with_data"),
            )
            .select("plant_id", "latest.*", "runs_with_data")
        )
        plant_health_table.upsert(
            plant_health_df.filter("runs_with_data > 0"),
            batch_id,
            removed=plant_health_df.filter("runs_with_data = 0"),
        )

    return upsert_stream(health_df, plant_health_table, pace, refresh_plant_health)
