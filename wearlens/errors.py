"""User-facing input errors and the validation checks that raise them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a job's input is missing, empty, too small or lacks required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with an ``InputError`` listing every required column missing from the DataFrame."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"Missing required columns: {', '.join(missing)}")
