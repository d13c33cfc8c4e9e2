"""Retraining policy: retrain when over 30% of the features drift, and at least quarterly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from wearlens.domain import DRIFT_RETRAIN_PCT, FEATURES, RETRAIN_EVERY_MONTHS
from wearlens.functions.labels import drift_traffic_light
from wearlens.operators.drift import (
    drift_from_previous_periods,
    detect_drift_against_previous_periods,
)
from wearlens.runtime import checkpoint

_STEP_TYPE = "struct<month_start: date, baseline_month: date, lag: int, drifted: int, decision: string>"


def _next_step_sql(prev_step: str, month: str) -> str:
    """Build the SQL for a month's decision from the previous step. Any decision but 'keep' resets the baseline."""
    lag = f"if({prev_step}.decision = 'keep', {prev_step}.lag + 1, 1)"
    baseline = f"if({prev_step}.decision = 'keep', {prev_step}.baseline_month, {prev_step}.month_start)"
    drift_count = f"CASE WHEN {prev_step} IS NOT NULL THEN coalesce({month}.drifted_by_lag[{lag} - 1], 0) END"
    decision = f"""CASE WHEN {prev_step} IS NULL THEN 'initial'
        WHEN {drift_count} * 100 > {DRIFT_RETRAIN_PCT * len(FEATURES)} THEN 'drift'
        WHEN add_months({baseline}, {RETRAIN_EVERY_MONTHS}) <= {month}.month_start THEN 'quarterly'
        ELSE 'keep' END"""
    return f"CAST(({month}.month_start, {baseline}, {lag}, {drift_count}, {decision}) AS {_STEP_TYPE})"


def replay_retraining_policy(unimputed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decide for each group and month whether to keep or retrain the model.

    Expects deduplicated readings with ``month_start`` and unimputed features. Returns, per group and month, the
    active ``baseline_month``, the number of ``drifted`` features, the traffic ``light`` and the ``decision``:
    'initial', 'keep', 'drift' or 'quarterly'.

    Each decision depends on the previous one. Since a baseline lasts at most three months, all candidate drift
    tests run up front, and the replay is a fold over each group's small array of monthly counts.
    """
    distinct_months_df = unimputed_df.select(*keys, "month_start").distinct()
    months_df = checkpoint(
        detect_drift_against_previous_periods(distinct_months_df, keys, "month_start")
    )
    period_readings_df = unimputed_df.join(months_df, [*keys, "month_start"])
    lags = range(1, RETRAIN_EVERY_MONTHS + 1)
    drift_counts_df = (
        drift_from_previous_periods(
            period_readings_df, FEATURES, keys, lookback=RETRAIN_EVERY_MONTHS
        )
        .groupBy(*keys, "period_no")
        .agg(
            array(
                *(
                    expr(f"int(count_if(drift_detected AND lag = {lag}))")
                    for lag in lags
                )
            ).alias("drifted_by_lag")
        )
    )
    history_df = (
        months_df.join(drift_counts_df, [*keys, "period_no"], "left")
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(month_start, drifted_by_lag))) AS months"
            )
        )
    )
    step_sql = _next_step_sql("try_element_at(steps, -1)", "month")
    replay_sql = f"""aggregate(months, CAST(array() AS array<{_STEP_TYPE}>),
                          (steps, month) -> concat(steps, array({step_sql})))"""
    traffic_light = drift_traffic_light(col("drifted") * 100 / len(FEATURES)).alias(
        "light"
    )
    return history_df.selectExpr(*keys, f"inline({replay_sql})").select(
        *keys, "month_start", "baseline_month", "drifted", traffic_light, "decision"
    )
