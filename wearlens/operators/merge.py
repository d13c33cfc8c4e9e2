"""Merge targets and upserts for corrected readings, reviewer labels and audit records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, struct, when

from wearlens.domain import FAILURE_MODES, LABEL
from wearlens.functions.sensors import is_labelled
from wearlens.operators.oversight import get_latest_verdicts
from wearlens.sources.tables import deduplicate


def build_initial_readings(readings: DataFrame) -> DataFrame:
    """Build the merge target: deduplicate readings, convert NaN to null and add null file lineage columns."""

    def nan_to_null(name: str) -> Column:
        return expr(f"nanvl({name}, NULL) AS {name}")

    sensors = (
        nan_to_null("air_temp_k"),
        nan_to_null("process_temp_k"),
        "rpm",
        nan_to_null("torque_nm"),
        "tool_wear_min",
    )
    columns = (
        "machine_id",
        "plant_id",
        "ts",
        "machine_type",
        *sensors,
        LABEL,
        *FAILURE_MODES,
    )
    return deduplicate(readings, "reading_id", *columns).selectExpr(
        "*", "'kept' AS origin", "bigint(NULL) AS file_id", "int(NULL) AS line_no"
    )


def build_reading_upserts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the latest source record per reading, unless the target already has that record or a later one.

    Spark keeps only the top record per reading in each map task, so frequently updated readings cause no skew.
    """
    latest_first = Window.partitionBy("reading_id").orderBy(
        desc("file_id"), desc("line_no")
    )
    latest_df = (
        source_df.filter("reading_id IS NOT NULL")
        .withColumn("_place", row_number().over(latest_first))
        .filter("_place = 1")
    )
    existing_df = target_df.selectExpr(
        "reading_id", "plant_id", "origin", "struct(file_id, line_no) AS set_by"
    )
    return (
        latest_df.join(existing_df, "reading_id", "left")
        .filter("set_by.file_id IS NULL OR struct(file_id, line_no) > set_by")
        .withColumn(
            "origin", expr("if(origin IN ('kept', 'updated'), 'updated', 'inserted')")
        )
        .select(*target_df.columns)
    )


def build_initial_labels(readings: DataFrame) -> DataFrame:
    """Build the label table from inspection labels, before any reviewer decisions are merged."""
    inspection_label = when(is_labelled(), col(LABEL)).alias("final_label")
    return deduplicate(readings, "reading_id", inspection_label).selectExpr(
        "*",
        "if(final_label IS NULL, 'none', 'inspection') AS label_source",
        "bigint(NULL) AS entry_id",
        "false AS conflicting",
    )


def build_label_upserts(labels: DataFrame, oversight_log: DataFrame) -> DataFrame:
    """Return label upserts from the latest reviewer verdicts. Inspection labels always take precedence."""
    inspection_df = labels.selectExpr(
        "reading_id", "if(label_source = 'inspection', final_label, NULL) AS found"
    )
    return inspection_df.join(
        get_latest_verdicts(oversight_log), "reading_id"
    ).selectExpr(
        "reading_id",
        "coalesce(found, review_label) AS final_label",
        "if(found IS NULL, 'review', 'inspection') AS label_source",
        "entry_id",
        "(found != review_label) IS TRUE AS conflicting",
    )


def build_audit_upserts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the new and changed audit records to upsert.

    An existing record keeps its run and decision even after they are removed from their source tables. They are
    replaced only by a later run or an earlier decision, either of which can arrive late.
    """
    is_later_run = "(new.started_at, new.run_id) > (old.started_at, old.run_id)"
    is_earlier_decision = """old.entry_id IS NULL
        OR new.entry_id IS NOT NULL AND (new.logged_at, new.entry_id) < (old.logged_at, old.entry_id)"""
    update_conditions = dict.fromkeys(["started_at", "run_id"], is_later_run)
    update_conditions |= dict.fromkeys(
        ["logged_at", "entry_id", "human_decision"], is_earlier_decision
    )
    existing_df = target_df.select(
        "prediction_id", struct(*source_df.columns).alias("old")
    )
    return (
        source_df.select("prediction_id", struct("*").alias("new"))
        .join(existing_df, "prediction_id", "left")
        .selectExpr(
            "old",
            *(
                f"if({update_conditions.get(c, 'true')}, new.{c}, old.{c}) AS {c}"
                for c in source_df.columns
            ),
        )
        .filter(~struct(*source_df.columns).eqNullSafe(col("old")))
        .drop("old")
    )
