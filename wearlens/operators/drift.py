"""Exact two-sample Kolmogorov-Smirnov (KS) tests for many features, groups and periods at once.

Values are first aggregated into counts per distinct value, so the cost of sorting scales with sensor
resolution rather than the number of readings. The samples being compared are pivoted into count columns,
so a single sorted pass yields all their empirical CDFs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, row_number

from wearlens.domain import DRIFT_SIGNIFICANCE
from wearlens.functions.kolmogorov import limiting_p_value, small_sample_p_value
from wearlens.functions.long_form import unpivot_features, with_feature_names
from wearlens.operators.ordered import running_sums, range_partition_groups
from wearlens.operators.quantiles import sketch_quantiles

# Number of periods processed in one sorted pass (a panel). Longer histories are split into several panels.
PERIODS_PER_PANEL = 12

# Approximate limit on values aggregated per task when the number of groups grows with the number of readings.
VALUES_PER_TASK = 1_000_000


def value_counts(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per group and ``feature``."""
    return with_feature_names(
        unpivot_features(df, keys, features)
        .groupBy(*keys, "feature_no", "value")
        .count(),
        features,
    )


def moments(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` and population ``std`` per group and feature from value counts.

    Uses a two-pass algorithm to avoid losing precision on low-variance sensors. The first-pass means are
    broadcast, so ``keys`` must have low cardinality, such as the two samples of a test or calendar periods.
    """
    group_cols = [*keys, "feature"]
    means_df = counts_df.groupBy(*group_cols).agg(
        expr("sum(value * count) / sum(count) AS mean")
    )
    std = expr("sqrt(sum(count * pow(value - mean, 2)) / sum(count)) AS std")
    return (
        counts_df.join(broadcast(means_df), group_cols)
        .groupBy(*group_cols, "mean")
        .agg(std)
    )


def _unpivot_features(
    df: DataFrame,
    keys: Sequence[str],
    keep_exprs: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Apply ``unpivot_features``, retaining ``keys`` and ``keep_exprs``.

    Each group has its own distinct values, so total cardinality is unbounded. Grouped rows are therefore
    range-partitioned first, which lets each partition be aggregated locally.
    """
    if not keys:
        return unpivot_features(df, keep_exprs, features)
    partitioned_df = range_partition_groups(
        df.selectExpr(*features, *keys, *keep_exprs),
        keys,
        VALUES_PER_TASK // len(features),
    )
    return unpivot_features(
        partitioned_df, partitioned_df.columns[len(features) :], features
    )


def _compute_ks_distances(
    counts_df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute KS distances between sample pairs from rows of ``keys``, ``sample``, ``value`` and ``count``.

    Returns one row per group and pair where both samples are non-empty, with ``baseline`` and ``recent``
    (the sample ids), ``baseline_count``, ``recent_count`` and ``ks_statistic``.
    """
    sample_ids = sorted({sample_id for pair in pairs for sample_id in pair})
    partition_cols = ["_slice"] if "_slice" in counts_df.columns else []
    pivoted_df = counts_df.groupBy(*partition_cols, *keys, "value").agg(
        *(
            expr(f"sum(if(sample = {sample_id}, count, 0)) AS n{sample_id}")
            for sample_id in sample_ids
        )
    )
    cumulative_df = running_sums(
        pivoted_df.drop("_slice"),
        keys,
        ["value"],
        [f"n{n}" for n in sample_ids],
        with_ties=True,
    )
    cdf_df = cumulative_df.selectExpr(
        *keys,
        *(f"n{n}_total" for n in sample_ids),
        *(f"n{n}_running / greatest(n{n}_total, 1) AS share{n}" for n in sample_ids),
    )
    distances_df = cdf_df.groupBy(*keys).agg(
        *(expr(f"max(n{n}_total) AS size{n}") for n in sample_ids),
        *(expr(f"max(abs(share{a} - share{b})) AS gap{a}_{b}") for a, b in pairs),
    )
    stack_args = ", ".join(f"{a}, {b}, size{a}, size{b}, gap{a}_{b}" for a, b in pairs)
    output_cols = "baseline, recent, baseline_count, recent_count, ks_statistic"
    return distances_df.selectExpr(
        *keys, f"stack({len(pairs)}, {stack_args}) AS ({output_cols})"
    ).filter("baseline_count > 0 AND recent_count > 0")


def _with_drift_flag(
    distances_df: DataFrame, exact_when_small: bool = False
) -> DataFrame:
    p_value_fn = small_sample_p_value if exact_when_small else limiting_p_value
    p_values_df = distances_df.withColumn(
        "p_value", p_value_fn("ks_statistic", "baseline_count", "recent_count")
    )
    return p_values_df.withColumn("drift_detected", col("p_value") < DRIFT_SIGNIFICANCE)


def detect_drift(
    df: DataFrame,
    is_recent_col: str,
    features: Sequence[str],
    keys: Sequence[str] = (),
    exact_when_small: bool = False,
) -> DataFrame:
    """Run a KS test of the rows where the boolean column ``is_recent_col`` is true against those where it is false.

    Returns one row per group and feature where both samples are non-empty, with ``baseline_count``,
    ``recent_count``, ``ks_statistic``, ``p_value`` and ``drift_detected``.
    """
    values_df = _unpivot_features(
        df, keys, [f"int({is_recent_col}) AS sample", "1 AS count"], features
    )
    distances_df = with_feature_names(
        _compute_ks_distances(values_df, [*keys, "feature_no"], [(0, 1)]), features
    )
    if exact_when_small:
        # The rows are small but expensive to process, so Spark's size-based partitioning would use too few tasks.
        distances_df = distances_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
    return _with_drift_flag(distances_df.drop("baseline", "recent"), exact_when_small)


def detect_drift_from_counts(counts_df: DataFrame, is_recent_col: str) -> DataFrame:
    """Run the same test as ``detect_drift`` on the value counts of the two samples."""
    samples_df = counts_df.withColumn("sample", col(is_recent_col).cast("int"))
    return _with_drift_flag(
        _compute_ks_distances(samples_df, ["feature"], [(0, 1)]).drop(
            "baseline", "recent"
        )
    )


def detect_drift_against_baseline(
    baseline_counts_df: DataFrame, period_counts_df: DataFrame
) -> DataFrame:
    """Test each 0-based ``period`` against a single baseline. Both inputs are value counts.

    Returns one row per period and feature where both samples are non-empty, with the metrics of ``detect_drift``.
    """
    panel_size = PERIODS_PER_PANEL
    periods_df = period_counts_df.selectExpr(
        "feature",
        "value",
        "count",
        f"period DIV {panel_size} AS panel",
        f"int(period % {panel_size}) AS sample",
    )
    # Safe to broadcast: one row per feature and 12 calendar periods, regardless of the number of readings.
    panels_df = broadcast(periods_df.select("feature", "panel").distinct())
    baselines_df = baseline_counts_df.join(panels_df, "feature").selectExpr(
        "feature", "value", "count", "panel", f"{panel_size} AS sample"
    )
    pairs = [(panel_size, sample_id) for sample_id in range(panel_size)]
    distances_df = _compute_ks_distances(
        periods_df.union(baselines_df), ["panel", "feature"], pairs
    )
    period_distances_df = distances_df.withColumn(
        "period", expr(f"int(panel * {panel_size} + recent)")
    )
    return _with_drift_flag(period_distances_df.drop("panel", "baseline", "recent"))


def detect_drift_against_previous_periods(
    periods_df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add a 0-based ``period_no`` and its group maximum ``last_no``, given one row per group and calendar period."""
    ordered_window = Window.partitionBy(*keys).orderBy(period_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return periods_df.withColumns(
        {
            "period_no": row_number().over(ordered_window) - 1,
            "last_no": count("*").over(full_window) - 1,
        }
    )


def drift_from_previous_periods(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    lookback: int,
    weight: str = "1",
) -> DataFrame:
    """Test each period in a group against each of the ``lookback`` periods before it.

    Input rows need ``period_no`` and ``last_no`` from ``detect_drift_against_previous_periods``, and each counts
    ``weight`` times. Returns one row per group, feature, ``period_no`` and 1-based ``lag`` where both samples are
    non-empty, with the metrics of ``detect_drift``.
    """
    # Panels overlap by the lookback so that every compared pair of periods falls within one panel.
    stride = PERIODS_PER_PANEL - lookback
    first_panel_sql = f"greatest(period_no - {lookback}, 0) DIV {stride}"
    last_panel_sql = f"least(period_no, greatest(last_no - {lookback}, 0)) DIV {stride}"
    exploded_df = df.withColumn(
        "panel", expr(f"explode(sequence({first_panel_sql}, {last_panel_sql}))")
    )
    sample_sql = f"period_no - panel * {stride} AS sample"
    values_df = _unpivot_features(
        exploded_df, keys, ["panel", sample_sql, f"{weight} AS count"], features
    )
    pairs = [
        (a, b) for b in range(PERIODS_PER_PANEL) for a in range(max(b - lookback, 0), b)
    ]
    distances_df = (
        with_feature_names(
            _compute_ks_distances(values_df, [*keys, "panel", "feature_no"], pairs),
            features,
        )
        .filter(f"panel = 0 OR recent >= {lookback}")
        .selectExpr(
            "*",
            f"int(panel * {stride} + recent) AS period_no",
            "recent - baseline AS lag",
        )
    )
    return _with_drift_flag(distances_df.drop("panel", "baseline", "recent"))


def approximate_ks_statistic(
    df: DataFrame, is_recent_col: str, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Estimate the KS statistic from mergeable quantile sketches, in one pass and without sorting the values.

    Each sample is approximated by 1000 evenly spaced quantiles. The CDF error is 0.0005 from the spacing plus
    under 0.001 from the sketch, so the error in ``ks_estimate`` is at most twice their sum.
    """
    num_quantiles = 1000
    group_cols = [*keys, "feature"]
    quantiles_df = sketch_quantiles(
        df,
        [*keys, is_recent_col],
        features,
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)],
    )
    # Each window partition is bounded: it holds only the quantiles of two sketches.
    cumulative_diff = F.sum(expr(f"if({is_recent_col}, 1, -1)")).over(
        Window.partitionBy(*group_cols).orderBy("mark")
    )
    return (
        quantiles_df.select(
            *group_cols,
            is_recent_col,
            "value_count",
            explode("quantiles").alias("mark"),
        )
        .withColumn("lead", cumulative_diff)
        .groupBy(*group_cols)
        .agg(
            expr(
                f"max(value_count) FILTER (WHERE NOT {is_recent_col}) AS baseline_count"
            ),
            expr(f"max(value_count) FILTER (WHERE {is_recent_col}) AS recent_count"),
            expr(f"max(abs(lead)) / {num_quantiles} AS ks_estimate"),
        )
        .filter("baseline_count > 0 AND recent_count > 0")
    )
