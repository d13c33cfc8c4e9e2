"""Confusion matrix counts and derived classification metrics. Failure is the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wearlens.domain import ALERT_THRESHOLD, LABEL

# Each cell of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
TOTAL_COUNT_SQL = "tp + fp + fn + tn"

# Each metric as (numerator, denominator).
_RATES = {
    "accuracy": ("tp + tn", TOTAL_COUNT_SQL),
    "precision_score": ("tp", "tp + fp"),
    "recall_score": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    "actual_failure_rate": ("tp + fn", TOTAL_COUNT_SQL),
    "predicted_failure_rate": ("tp + fp", TOTAL_COUNT_SQL),
    "false_positive_rate": ("fp", "fp + tn"),
    "false_negative_rate": ("fn", "fn + tp"),
}
RATE_NAMES = tuple(_RATES)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is 0 or either operand is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def predicted_class(probability_col: str = "failure_prob") -> Column:
    return expr(f"int({probability_col} > {ALERT_THRESHOLD}D)")


def count_where(condition: str, alias: str, weight: str = "1") -> Column:
    """Return the weighted count of rows matching ``condition`` as a column named ``alias``."""
    return expr(f"coalesce(sum(if({condition}, {weight}, 0)), 0) AS {alias}")


def confusion_counts(
    label_col: str = LABEL, prediction_col: str = "predicted", weight: str = "1"
) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring rows with null or non-binary values."""
    return [
        count_where(
            f"{label_col} = {actual} AND {prediction_col} = {predicted}", cell, weight
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def rate(name: str) -> Column:
    """Compute one of the ``RATE_NAMES`` metrics from the row's confusion counts."""
    return safe_divide(*_RATES[name])


def rate_columns(*names: str) -> list[Column]:
    return [rate(name).alias(name) for name in names]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column under its original name, returning 0 for empty input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]
