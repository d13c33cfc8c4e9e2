"""General-purpose column expressions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from wearlens.domain import RETENTION_YEARS


def double_literal(value: float) -> str:
    """Return SQL for the exact double value; a bare ``1.5`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def string_array_literal(names: Sequence[str]) -> str:
    """Return a SQL string array literal. The names must not need escaping."""
    return f"array({', '.join(map(repr, names))})"


def finite_or_null(column: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return expr(
        f"CASE WHEN abs(double({column})) < double('inf') THEN double({column}) END"
    )


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small literal mapping, returning null for unknown keys."""
    key = col(key) if isinstance(key, str) else key
    (first_key, first_value), *other_items = mapping.items()
    case_expr = when(key == first_key, first_value)
    for other_key, value in other_items:
        case_expr = case_expr.when(key == other_key, value)
    return case_expr


def period_start(timestamp: str, period: str) -> Column:
    """Return the first day of the week (Monday), month or quarter, regardless of the session time zone."""
    return expr(f"trunc(date({timestamp}), '{period}') AS {period}_start")


def retain_until(timestamp: str) -> Column:
    """Return the last day of a record's retention period. 29 February maps to 28 February."""
    return expr(
        f"add_months(date({timestamp}), {12 * RETENTION_YEARS}) AS retain_until"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds between two wall-clock timestamps."""
    return expr(f"double(CAST({end} - {start} AS decimal(20, 6)))")


def feature_rank(score: Column | str, partition_cols: Sequence[str] = ()) -> Column:
    """Rank features by descending score, breaking ties by name. Expects one row per feature and group."""
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc(score), "feature")
    )


def rank_entries(entries: Column, score_fn: Callable[[Column], Column]) -> Column:
    """Return array entries as ``(rank_no, entry)`` structs by descending score. Ties keep their input order."""
    keyed_entries = transform(
        entries,
        lambda entry, index: struct(
            score_fn(entry).alias("strength"),
            (-index).alias("earliness"),
            entry.alias("entry"),
        ),
    )
    return transform(
        sort_array(keyed_entries, asc=False),
        lambda item, index: struct(
            (index + 1).alias("rank_no"), item["entry"].alias("entry")
        ),
    )


def length(collection: str) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return expr(f"greatest(size({collection}), 0)")
