"""Exact column quantiles by iterative histogram refinement, and approximate quantiles per group.

Spark's ``percentile`` collects every distinct value of a column in one task. Here each pass counts the
values in a bounded number of bins, and the next pass refines only the bins that contain a target rank.
No input rows are shuffled, all columns share each scan, and each pass is a few thousand times finer than the last.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from wearlens.functions.long_form import unpivot_features, with_feature_names
from wearlens.runtime import create_local_dataframe

CELLS_PER_SPAN = 4096

# Size parameter of the KLL sketches (Karnin, Lang and Liberty, 2016). At this size the rank error is below
# 0.0004 with 99% confidence, and the probability of reaching 0.001 is negligible.
SKETCH_SIZE = 8192

# The value range is initially unknown. A fourth-root scale gives fine bins at all typical magnitudes, 51,201 at most.
_INITIAL_BIN_SQL = "bigint(signum(value) * sqrt(sqrt(least(abs(value), 1e8))) * 256)"


class _ValueRange(NamedTuple):
    """A range of ``size`` column values from ``low`` to ``high``, starting at 0-based rank ``start``."""

    column_no: int
    low: float = -math.inf
    high: float = math.inf
    start: int = 0
    size: int = 0


def _collect_non_empty_bins(
    values_df: DataFrame, spans: Sequence[_ValueRange], bin_sql: str
) -> list[_ValueRange]:
    """Collect the non-empty bins for each ``span_no``. ``bin_sql`` must be non-decreasing in the value."""
    bins_df = values_df.groupBy("span_no", expr(f"{bin_sql} AS cell")).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    start_ranks = [span.start for span in spans]
    bins = []
    for span_no, low, high, size in sorted(bins_df.drop("cell").collect()):
        bins.append(
            _ValueRange(spans[span_no].column_no, low, high, start_ranks[span_no], size)
        )
        start_ranks[span_no] += size
    return bins


def _subdivide_ranges(
    values_df: DataFrame, spans: Sequence[_ValueRange]
) -> list[_ValueRange]:
    """Split small ranges into distinct values, and large ranges into two endpoints with equal-width bins between."""
    # Safe to broadcast: at most two ranges per requested quantile.
    bounds_df = create_local_dataframe(
        values_df.sparkSession,
        [(span_no, *span) for span_no, span in enumerate(spans)],
        "span_no int, feature_no int, low double, high double, start bigint, size bigint",
    )
    bin_sql = f"""CASE WHEN size <= {CELLS_PER_SPAN} THEN value
                    WHEN value = low THEN -1 WHEN value = high THEN {CELLS_PER_SPAN + 2}
                    ELSE coalesce(width_bucket(value, low, high, {CELLS_PER_SPAN}), 0) END"""
    in_range_df = values_df.join(broadcast(bounds_df), "feature_no").filter(
        "value BETWEEN low AND high"
    )
    return _collect_non_empty_bins(in_range_df, spans, bin_sql)


class Histograms:
    """Histograms of numeric columns, excluding nulls and NaN.

    Construction scans the input once and exact quantiles take a few more scans, so the input should be materialized.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._columns = list(columns)
        self._values = unpivot_features(df, [], columns).filter("NOT isnan(value)")
        initial_ranges = [_ValueRange(column_no) for column_no in range(len(columns))]
        self._cells = _collect_non_empty_bins(
            self._values.withColumnRenamed("feature_no", "span_no"),
            initial_ranges,
            _INITIAL_BIN_SQL,
        )

    def count(self, column: str, code: int | None = None) -> int:
        """Count a column's non-missing values, or only those equal to ``code`` (for small-integer columns only)."""
        column_no = self._columns.index(column)
        return sum(
            bin_.size
            for bin_ in self._cells
            if bin_.column_no == column_no and code in (None, bin_.low)
        )

    def quantiles(self, probabilities: Sequence[float]) -> dict[str, list[float]]:
        """Return exact quantiles for each non-empty column, linearly interpolated at rank ``p * (n - 1)``."""
        sizes = map(self.count, self._columns)
        target_ranks = {
            idx: [p * (size - 1) for p in probabilities]
            for idx, size in enumerate(sizes)
            if size
        }
        values_by_rank = self._values_at(
            {
                idx: {*map(math.floor, ranks), *map(math.ceil, ranks)}
                for idx, ranks in target_ranks.items()
            }
        )

        def interpolate(column_no: int, rank: float) -> float:
            lower = values_by_rank[column_no, math.floor(rank)]
            upper = values_by_rank[column_no, math.ceil(rank)]
            return lower if lower == upper else lower + (upper - lower) * (rank % 1)

        return {
            self._columns[idx]: [interpolate(idx, rank) for rank in ranks]
            for idx, ranks in target_ranks.items()
        }

    def _values_at(
        self, target_ranks: Mapping[int, set[int]]
    ) -> dict[tuple[int, int], float]:
        """Find the value at each column's target ranks by refining their bins down to a single distinct value."""
        spans, values_by_rank = self._cells, {}
        while spans:
            unresolved = []
            for span in spans:
                ranks_in_span = [
                    rank
                    for rank in target_ranks[span.column_no]
                    if 0 <= rank - span.start < span.size
                ]
                if span.low == span.high:
                    values_by_rank.update(
                        {(span.column_no, rank): span.low for rank in ranks_in_span}
                    )
                elif ranks_in_span:
                    unresolved.append(span)
            spans = _subdivide_ranges(self._values, unresolved) if unresolved else []
        return values_by_rank


def sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return approximate ``quantiles`` and exact ``value_count``, ``min_value`` and ``max_value`` per group and feature."""
    summaries_sql = ", ".join(
        f"""named_struct('value_count', count({name}), 'min_value', min(double({name})),
                         'max_value', max(double({name})),
                         'sketch', kll_sketch_agg_double(double({name}), {SKETCH_SIZE}))"""
        for name in features
    )
    quantiles_sql = f"kll_sketch_get_quantile_double(sketch, array({', '.join(f'{p}D' for p in probabilities)}))"
    sketches_df = (
        df.groupBy(*keys)
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(*keys, "posexplode(summaries) AS (feature_no, summary)")
        .select(*keys, "feature_no", "summary.*")
        .withColumn(
            "quantiles", expr(f"CASE WHEN value_count > 0 THEN {quantiles_sql} END")
        )
    )
    return with_feature_names(
        sketches_df.filter("value_count > 0").drop("sketch"), features
    )
