"""Evaluate predictions against inspection labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from wearlens.domain import LABEL, MAX_FNR, SEED
from wearlens.functions.metrics import (
    CONFUSION_CELLS,
    count_where,
    predicted_class,
    rate,
    rate_columns,
    safe_divide,
)
from wearlens.functions.sensors import is_labelled
from wearlens.operators.ordered import running_sums
from wearlens.sources.tables import count_distinct_keys, deduplicate

_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")

_MIN_ROWS_PER_HOT_KEY = 10_000
_MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 0.001


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep logged predictions with a probability between 0 and 1, and add their ``predicted`` class."""
    return prediction_log.filter("failure_prob BETWEEN 0 AND 1").withColumn(
        "predicted", predicted_class()
    )


def _hot_readings(prediction_log: DataFrame, readings: DataFrame) -> list[int]:
    """Sample reading ids to find hot keys with many predictions or duplicates, most frequent first."""
    ids_df = (
        prediction_log.select("reading_id")
        .union(readings.select("reading_id"))
        .dropna()
    )
    sample_counts_df = (
        ids_df.sample(_SAMPLE_FRACTION, SEED).groupBy("reading_id").count()
    )
    hot_keys_df = sample_counts_df.filter(
        col("count") >= _MIN_ROWS_PER_HOT_KEY * _SAMPLE_FRACTION
    )
    return [
        row.reading_id for row in hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]


def join_predictions_to_labels(
    prediction_log: DataFrame,
    readings: DataFrame,
    prediction_cols: Sequence[Column | str],
    of_reading: Sequence[str] = (),
) -> DataFrame:
    """Join valid, deduplicated predictions to their readings' labels, keeping the requested columns.

    Predictions with equal values in these columns are aggregated into one row with a ``count``. Each table is
    shuffled once, by reading id. Only hot keys are pre-aggregated across all tasks, to avoid skew in the join.
    Both paths produce the same rows, so the result does not depend on which keys are treated as hot.
    """
    valid_df = filter_valid_predictions(prediction_log)
    labelled_df = readings.filter(is_labelled())

    def join_subset(condition: Column, join_on: str | None = None) -> DataFrame:
        predictions_df = count_distinct_keys(
            valid_df.filter(condition),
            "prediction_id",
            "reading_id",
            *prediction_cols,
            join_on=join_on,
        )
        labels_df = deduplicate(
            labelled_df.filter(condition),
            "reading_id",
            LABEL,
            *of_reading,
            join_on=join_on,
        )
        return predictions_df.join(labels_df, "reading_id")

    # If there are no hot keys, Spark prunes that branch from the plan.
    is_hot_key = col("reading_id").isin(_hot_readings(prediction_log, readings))
    return join_subset(~is_hot_key, join_on="reading_id").union(join_subset(is_hot_key))


def build_classification_report(
    counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per observed class, plus macro and weighted averages, from each group's confusion counts."""
    one_vs_rest_sql = (
        "stack(2, '1', tp, fp, fn, '0', tn, fn, fp) AS (class_name, tp, fp, fn)"
    )
    class_metrics_df = (
        counts_df.select(*keys, *rate_columns("accuracy"), expr(one_vs_rest_sql))
        .filter("tp + fp + fn > 0")
        .select("*", *rate_columns(*_CLASS_METRICS), expr("tp + fn AS support"))
    )
    report_rows_sql = "stack(3, class_name, 1L, 'macro avg', 1L, 'weighted avg', support) AS (report_row, weight)"
    return (
        class_metrics_df.selectExpr("*", report_rows_sql)
        .groupBy(*keys, "report_row")
        .agg(
            *(
                safe_divide(f"sum({name} * weight)", "sum(weight)").alias(name)
                for name in _CLASS_METRICS
            ),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def sweep_thresholds(
    outcomes_df: DataFrame, keys: Sequence[str], max_fnr: float = MAX_FNR
) -> DataFrame:
    """Compute confusion counts per group using each distinct ``failure_prob`` as an inclusive alert threshold.

    Takes the output of ``join_predictions_to_labels``. ``recommended`` marks the highest threshold with a false
    negative rate of at most ``max_fnr``.
    """
    label_counts_df = outcomes_df.groupBy(
        *keys, col("failure_prob").alias("threshold")
    ).agg(
        count_where(f"{LABEL} = 1", "failed", "count"),
        count_where(f"{LABEL} = 0", "sound", "count"),
    )
    confusion_df = running_sums(
        label_counts_df, keys, ["threshold"], ["failed", "sound"], descending=True
    ).selectExpr(
        "*",
        "failed_running AS tp",
        "sound_running AS fp",
        "failed_total - failed_running AS fn",
        "sound_total - sound_running AS tn",
    )
    is_highest = expr("tp + fp = failed + sound")
    next_higher_exceeds_max_fnr = safe_divide("fn + failed", "fn + tp") > max_fnr
    recommended = (rate("false_negative_rate") <= max_fnr) & (
        is_highest | next_higher_exceeds_max_fnr
    )
    return confusion_df.select(
        *keys,
        "threshold",
        *CONFUSION_CELLS,
        *rate_columns("false_negative_rate", "false_positive_rate"),
        recommended.alias("recommended"),
    )
