"""Jobs for human oversight of predictions: audit trail, review compliance, review outcomes and label feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from wearlens.domain import LABEL
from wearlens.functions.columns import period_start, retain_until, seconds_between
from wearlens.functions.metrics import count_where, sum_columns
from wearlens.functions.sensors import is_labelled
from wearlens.operators import merge
from wearlens.operators.ordered import as_of_join, running_sums
from wearlens.operators.oversight import (
    action_group,
    is_alert,
    verdict_to_label,
    with_first_review,
)
from wearlens.runtime import resolve_output_dir
from wearlens.sources.outputs import OutputTable
from wearlens.sources.tables import count_distinct_keys, deduplicate, read_table

AUDIT_SCHEMA = f"""prediction_id bigint, reading_id bigint, model_tag string, scored_at timestamp_ntz,
    model_prediction string, machine_id bigint, plant_id bigint, {LABEL} int, run_id bigint, started_at timestamp_ntz,
    entry_id bigint, logged_at timestamp_ntz, human_decision string, retain_until date"""


def prediction_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert an audit record for every prediction into the ``audit_trail`` table and return the table.

    Each record links the reading, the plant's latest training run as of scoring, and the first subsequent human
    decision. A rerun inserts new records, backfills existing ones and preserves data since deleted from the sources.
    """
    audit_table = OutputTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/audit_trail",
        AUDIT_SCHEMA,
        ["prediction_id"],
    )
    model_prediction = when(is_alert(), "FAILURE").when(
        expr("failure_prob BETWEEN 0 AND 1"), "NO_FAILURE"
    )
    prediction_log = read_table(spark, data_dir, "prediction_log").withColumn(
        "model_prediction", model_prediction
    )
    predictions = deduplicate(
        prediction_log,
        "prediction_id",
        "reading_id",
        "model_tag",
        "scored_at",
        "model_prediction",
    )
    readings = read_table(spark, data_dir, "sensor_readings").select(
        "reading_id", "machine_id", "plant_id", LABEL
    )
    deleted_readings = (
        audit_table.read()
        .filter("machine_id IS NOT NULL")
        .select(*readings.columns)
        .join(readings, "reading_id", "anti")
    )
    with_readings = predictions.join(
        deduplicate(readings.union(deleted_readings), *readings.columns),
        "reading_id",
        "left",
    )
    with_reviews = with_first_review(
        with_readings, read_table(spark, data_dir, "oversight_log"), "human_decision"
    )
    runs = read_table(spark, data_dir, "training_runs").select(
        "plant_id", "started_at", "run_id"
    )
    audit_records = as_of_join(
        with_reviews, runs, "plant_id", "scored_at", "started_at", "run_id"
    )
    audit_table.upsert(
        merge.build_audit_upserts(
            audit_table.read(), audit_records.select("*", retain_until("scored_at"))
        )
    )
    return audit_table.read().drop("started_at", "logged_at")


def approval_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the human review rate and review latency of failure predictions, per serving model and month."""
    group_keys = ["model_tag", "month_start"]
    predictions = read_table(spark, data_dir, "prediction_log")
    alerts = deduplicate(
        predictions.filter(is_alert()),
        "prediction_id",
        "reading_id",
        "model_tag",
        "scored_at",
    )
    reviews = with_first_review(
        alerts,
        read_table(spark, data_dir, "oversight_log"),
        action_group().alias("action"),
    )
    counts_by_wait = reviews.groupBy(
        "model_tag",
        period_start("scored_at", "month"),
        seconds_between("scored_at", "logged_at").alias("wait_s"),
    ).agg(
        count("*").alias("alerts"),
        count("entry_id").alias("reviewed"),
        expr("count_if(action = 'APPROVED') AS approved"),
        expr("count_if(action = 'OVERRIDE') AS overridden"),
    )
    # The median is the mean of the wait times that have at most half of the reviews on either side.
    median_condition = "reviewed_total BETWEEN 2 * (reviewed_running - reviewed) AND 2 * reviewed_running"
    return (
        running_sums(counts_by_wait, group_keys, ["wait_s"], ["reviewed"])
        .groupBy(*group_keys)
        .agg(
            *sum_columns("alerts", "reviewed", "approved", "overridden"),
            expr("sum(reviewed) / sum(alerts) AS review_rate"),
            expr(f"avg(wait_s) FILTER (WHERE {median_condition}) AS median_wait_s"),
            F.max("wait_s").alias("max_wait_s"),
        )
    )


def oversight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate human approvals and overrides against ground-truth inspection labels, by month.

    ``failures_waved_through`` counts true failures that the model predicted and a reviewer dismissed.
    """
    entry_counts = count_distinct_keys(
        read_table(spark, data_dir, "oversight_log"),
        "entry_id",
        "reading_id",
        period_start("logged_at", "month"),
        action_group().alias("action_group"),
        verdict_to_label("model_prediction").alias("model"),
        verdict_to_label("human_decision").alias("human"),
    )
    labels = deduplicate(
        read_table(spark, data_dir, "sensor_readings").filter(is_labelled()),
        "reading_id",
        LABEL,
    )
    has_all_labels = f"model + human + {LABEL} IS NOT NULL"
    count_conditions = {
        "entries": "true",
        "disagreements": "model != human",
        "judged": has_all_labels,
        "model_right": f"{has_all_labels} AND model = {LABEL}",
        "human_right": f"{has_all_labels} AND human = {LABEL}",
        "failures_waved_through": f"{LABEL} = 1 AND model = 1 AND human = 0",
    }
    return (
        entry_counts.join(labels, "reading_id", "left")
        .groupBy("month_start", "action_group")
        .agg(
            *(
                count_where(condition, name, weight="count")
                for name, condition in count_conditions.items()
            )
        )
    )


def merge_review_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert human review decisions into the ``labels`` table, filling missing labels and flagging conflicts."""
    inspection_labels = merge.build_initial_labels(
        read_table(spark, data_dir, "sensor_readings")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/labels"
    labels_table = OutputTable(
        spark, path, inspection_labels.schema, keys=["reading_id"]
    )
    labels_table.upsert(
        merge.build_label_upserts(
            labels_table.replace(inspection_labels),
            read_table(spark, data_dir, "oversight_log"),
        )
    )
    return labels_table.read()
