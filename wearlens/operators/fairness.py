"""Fairness metrics that compare model performance across machine types.

Machine types are product classes, not protected groups: "bias" here means unequal prediction quality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wearlens import domain
from wearlens.functions.columns import lookup
from wearlens.functions.labels import parity_band
from wearlens.functions.metrics import (
    TOTAL_COUNT_SQL,
    CONFUSION_CELLS,
    RATE_NAMES,
    confusion_counts,
    rate,
    rate_columns,
    sum_columns,
)
from wearlens.functions.sensors import has_known_type, type_code, type_group

# Maps each overall metric column in the fairness summary to its source rate.
OVERALL_RATES = {
    "overall_accuracy": "accuracy",
    "overall_precision": "precision_score",
    "overall_recall": "recall_score",
    "overall_f1": "f1_score",
}


def confusion_by_type(
    outcomes_df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute confusion counts per group and ``machine_type`` (L, M, H or 'other'), at most four rows per group."""
    return outcomes_df.groupBy(*keys, type_group().alias("machine_type")).agg(
        *confusion_counts(weight=weight)
    )


def _with_rates(counts_df: DataFrame) -> DataFrame:
    bias_score = expr("abs(actual_failure_rate - predicted_failure_rate)")
    error_gap = expr("abs(false_positive_rate - false_negative_rate)")
    type_biased = (bias_score > domain.MAX_BIAS_SCORE) | (
        error_gap > domain.MAX_ERROR_RATE_GAP
    )
    return counts_df.select(
        "*", expr(f"{TOTAL_COUNT_SQL} AS sample_size"), *rate_columns(*RATE_NAMES)
    ).withColumns({"bias_score": bias_score, "type_biased": type_biased})


def compute_fairness_by_type(
    counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute performance metrics and a bias flag for types L, M and H from ``confusion_by_type`` output."""
    proportion = col("sample_size") / F.sum("sample_size").over(
        Window.partitionBy(*keys)
    )
    return (
        _with_rates(counts_df)
        .withColumn("actual_proportion", proportion)
        .filter(has_known_type())
        .select(
            *keys,
            "machine_type",
            "sample_size",
            *CONFUSION_CELLS,
            *RATE_NAMES,
            lookup("machine_type", domain.EXPECTED_TYPE_MIX).alias(
                "expected_proportion"
            ),
            "actual_proportion",
            "bias_score",
            "type_biased",
        )
    )


def summarize_fairness(
    counts_df: DataFrame, keys: Sequence[str] = (), zero_fnr_is_bias: bool = True
) -> DataFrame:
    """Summarize ``confusion_by_type`` output per group: overall metrics, demographic parity and FNR disparity.

    Missed failures are the costly error, so false negative rates (FNR) are compared across types. A type with
    zero FNR makes the ratio infinite, which counts as disparity unless ``zero_fnr_is_bias`` is false.
    """
    known_type_filter = "FILTER (WHERE type_code IS NOT NULL)"
    has_multiple_types = "count(type_code) > 1"
    summary_df = (
        _with_rates(counts_df)
        .withColumn("type_code", type_code())
        .groupBy(*keys)
        .agg(
            *sum_columns("sample_size", *CONFUSION_CELLS),
            expr("int(count(type_code)) AS type_count"),
            expr(f"int(count_if(type_biased) {known_type_filter}) AS biased_types"),
            expr(
                f"""coalesce(max(predicted_failure_rate) {known_type_filter} - min(predicted_failure_rate) {known_type_filter}, 0D)
                       AS demographic_parity"""
            ),
            expr(
                f"CASE WHEN {has_multiple_types} THEN min(false_negative_rate) {known_type_filter} END AS min_fnr"
            ),
            expr(
                f"CASE WHEN {has_multiple_types} THEN max(false_negative_rate) {known_type_filter} END AS max_fnr"
            ),
            expr(
                f"""CASE WHEN {has_multiple_types} THEN max_by(machine_type, (false_negative_rate, type_code))
                       {known_type_filter} END AS worst_type"""
            ),
            expr("sum(if(machine_type = 'H', tp + fn, 0)) AS h_failures"),
            expr("sum(if(machine_type = 'L', tp + fn, 0)) AS l_failures"),
        )
        .filter("sample_size > 0")
    )
    fnr_difference = expr("max_fnr - min_fnr")
    fnr_ratio = expr("if(min_fnr = 0, double('inf'), max_fnr / min_fnr)")
    should_check_ratio = lit(zero_fnr_is_bias) | (col("min_fnr") > 0)
    has_disparity = (
        (fnr_difference > domain.MAX_FNR_DIFFERENCE)
        | (should_check_ratio & (fnr_ratio > domain.MAX_FNR_RATIO))
        | (col("max_fnr") > domain.MAX_FNR)
    ).eqNullSafe(True)
    return summary_df.withColumns(
        {
            **{name: rate(source) for name, source in OVERALL_RATES.items()},
            "parity_band": parity_band(col("demographic_parity")),
            "fnr_difference": fnr_difference,
            "fnr_ratio": fnr_ratio,
            "fnr_disparity": has_disparity,
            "bias_detected": has_disparity | (col("biased_types") > 0),
        }
    )
