"""Status labels and number formats shared by reports and monitors."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat, lit, when

from wearlens import domain


def size_tier(row_count: Column) -> Column:
    """Classify a sample size as 'unstable', 'small' or 'adequate' for modelling."""
    return (
        when(row_count < domain.MIN_STABLE_ROWS, "unstable")
        .when(row_count < domain.MIN_ADEQUATE_ROWS, "small")
        .otherwise("adequate")
    )


def drift_traffic_light(drift_pct: Column) -> Column:
    """Map the percentage of drifted features to 'good', 'warning' or 'error'. Null input returns null."""
    return (
        when(drift_pct <= domain.DRIFT_GOOD_PCT, "good")
        .when(drift_pct <= domain.DRIFT_RETRAIN_PCT, "warning")
        .when(drift_pct.isNotNull(), "error")
    )


def needs_retraining(drift_pct: Column) -> Column:
    return drift_pct > domain.DRIFT_RETRAIN_PCT


def parity_band(parity: Column) -> Column:
    return (
        when(parity < domain.PARITY_GOOD, "good")
        .when(parity > domain.PARITY_SIGNIFICANT, "significant")
        .otherwise("moderate")
    )


def format_decimal(value: Column, decimal_places: int) -> Column:
    """Format a number with fixed decimal places, or return 'N/A' for null."""
    return coalesce(
        call_function("format_number", value, lit("0." + "0" * decimal_places)),
        lit("N/A"),
    )


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage such as '97.30%'. Null is treated as 0."""
    return concat(format_decimal(coalesce(fraction, lit(0.0)) * 100, 2), lit("%"))
