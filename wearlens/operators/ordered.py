"""Skew-resistant running sums, previous values and as-of joins.

A standard window processes each group in a single task. Here rows are range-partitioned by group and sort order into
evenly sized buckets, so a hot key spans many buckets. After a single shuffle, windows run within each bucket and
carry-over values from the group's other buckets are joined in. Only a bucket's first and last groups can cross its
boundaries, so the carry-over table has at most two rows per bucket and is safe to broadcast.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from wearlens.domain import SEED
from wearlens.runtime import materialize

_MIN_ROWS_PER_BUCKET = 100_000
_MAX_ROWS_PER_BUCKET = 1_000_000
_MAX_BUCKETS = 10_000
_SAMPLES_PER_BUCKET = 25
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class _RangeBuckets(NamedTuple):
    """Rows with their bucket id (``_slice``), before and after repartitioning to one bucket per task."""

    stored: DataFrame
    one_per_task: DataFrame


def _assign_range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> _RangeBuckets:
    """Assign each row to a range bucket by binary search over sampled boundaries, embedded in the plan as a literal.

    The bucket count exceeds the shuffle partition count only to keep buckets near ``max_rows``, up to ``_MAX_BUCKETS``.
    The boundaries affect bucket balance, not correctness.
    """
    spark = df.sparkSession
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        max(row_count // _MIN_ROWS_PER_BUCKET, spark.sparkContext.defaultParallelism),
        shuffle_partitions,
    )
    num_buckets = max(
        num_buckets,
        min(-(-row_count // (max_rows or _MAX_ROWS_PER_BUCKET)), _MAX_BUCKETS),
    )
    # Use a non-literal zero: with no boundaries, constant folding would turn joins on the bucket id into cross joins.
    keyed_df = materialized_df.withColumns(
        {"_place": struct(*keys, *order_by), "_slice": F.hash(order_by[0]) % 1}
    )
    boundaries_df = (
        keyed_df.sample(
            min(_SAMPLES_PER_BUCKET * num_buckets / max(row_count, 1), 1.0), SEED
        )
        .selectExpr("sort_array(collect_list(_place)) AS sample")
        .selectExpr(
            f"transform(sequence(1L, {num_buckets}), n -> get(sample, int(n * size(sample) / {num_buckets}))) AS borders"
        )
    )
    boundaries_json = boundaries_df.select(
        to_json("borders", _MICROSECOND_TIMESTAMP_OPTIONS)
    ).first()[0]
    boundaries = from_json(
        lit(boundaries_json),
        boundaries_df.schema["borders"].dataType,
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
    for step in (1 << bit for bit in reversed(range((num_buckets - 1).bit_length()))):
        is_at_or_above = get(boundaries, col("_slice") + step - 1) <= col("_place")
        keyed_df = keyed_df.withColumn(
            "_slice", col("_slice") + when(is_at_or_above, step).otherwise(0)
        )
    bucketed_df = keyed_df.drop("_place")
    return _RangeBuckets(
        bucketed_df, bucketed_df.repartitionById(num_buckets, "_slice")
    )


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Range-partition into buckets (``_slice``) of up to about ``max_rows`` rows. Groups split only at boundaries."""
    return _assign_range_buckets(
        df.withColumn("_spread", F.hash("*")), keys, ["_spread"], max_rows
    ).one_per_task.drop("_spread")


def _window_clause_sql(
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    frame_end: str,
    frame_type: str = "ROWS",
) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ordering = ", ".join(
        f"{name} {'DESC' if descending else 'ASC'}" for name in order_by
    )
    return f"OVER ({partition} ORDER BY {ordering} {frame_type} BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
    descending: bool = False,
    with_ties: bool = False,
) -> DataFrame:
    """Add per-group ``<column>_running`` (including the current row) and ``<column>_total`` for each count column.

    ``count_cols`` must not contain nulls. ``order_by`` must be unique within a group unless ``with_ties`` is set,
    in which case the running sum includes all rows tied with the current row.
    """

    def build_sum_exprs(window: str, suffix: str) -> list[str]:
        return [f"sum({name}) {window} AS {name}_{suffix}" for name in count_cols]

    buckets = _assign_range_buckets(df, keys, order_by)
    partition_cols = ["_slice", *keys]
    group_window = _window_clause_sql(
        keys, ["_slice"], descending, "UNBOUNDED FOLLOWING"
    )
    carryover_df = (
        buckets.stored.groupBy(*partition_cols)
        .agg(*(expr(f"sum({name}) AS {name}") for name in count_cols))
        .selectExpr(
            *(f"{name} AS _carried_{name}" for name in partition_cols),
            f"count(*) {group_window} AS _slices",
            *build_sum_exprs(
                _window_clause_sql(keys, ["_slice"], descending, "1 PRECEDING"),
                "earlier",
            ),
            *build_sum_exprs(group_window, "everywhere"),
        )
        .filter("_slices > 1")
    )
    windowed_df = buckets.one_per_task.selectExpr(
        "*",
        *build_sum_exprs(
            _window_clause_sql(
                partition_cols,
                order_by,
                descending,
                "CURRENT ROW",
                "RANGE" if with_ties else "ROWS",
            ),
            "so_far",
        ),
        *build_sum_exprs(
            _window_clause_sql(
                partition_cols, order_by, descending, "UNBOUNDED FOLLOWING"
            ),
            "here",
        ),
    )
    join_condition = expr(
        " AND ".join(f"{name} <=> _carried_{name}" for name in partition_cols)
    )
    return windowed_df.join(broadcast(carryover_df), join_condition, "left").selectExpr(
        *df.columns,
        *(
            f"{name}_so_far + coalesce({name}_earlier, 0) AS {name}_running"
            for name in count_cols
        ),
        *(
            f"coalesce({name}_everywhere, {name}_here) AS {name}_total"
            for name in count_cols
        ),
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``previous_<column>``: the column's last non-null value among the preceding rows of the group."""
    buckets = _assign_range_buckets(df, keys, order_by)
    last_by = min_by if descending else max_by
    sort_key = when(isnotnull(column), struct(*keys, *order_by))
    # This window is unpartitioned, but processes only one row per bucket.
    preceding_buckets = _window_clause_sql([], ["_slice"], descending, "1 PRECEDING")
    carryover_df = (
        buckets.stored.groupBy("_slice")
        .agg(last_by(struct(*keys, column), sort_key).alias("_last"))
        .selectExpr("_slice", f"last(_last, true) {preceding_buckets} AS _earlier")
    )
    preceding_rows = _window_clause_sql(
        ["_slice", *keys], order_by, descending, "1 PRECEDING"
    )
    windowed_df = buckets.one_per_task.selectExpr(
        "*", f"last({column}, true) {preceding_rows} AS _here"
    )
    is_same_group = " AND ".join(f"{key} <=> _earlier.{key}" for key in keys) or "true"
    return windowed_df.join(broadcast(carryover_df), "_slice", "left").selectExpr(
        *df.columns,
        f"coalesce(_here, if({is_same_group}, _earlier.{column}, NULL)) AS previous_{column}",
    )


def as_of_join(
    left_df: DataFrame,
    events_df: DataFrame,
    key: str,
    left_time_col: str,
    event_time_col: str,
    event_id_col: str,
    forward: bool = False,
) -> DataFrame:
    """Left-join each row to the latest event for its key at or before its timestamp, breaking ties by highest id.

    With ``forward``, match the earliest event at or after the timestamp, breaking ties by lowest id. Rows and events
    are unioned into one timeline, so the work is linear in the number of rows and events per key.
    """
    event_cols = [name for name in events_df.columns if name != key]
    tagged_events_df = events_df.dropna(subset=[key, event_time_col]).select(
        key,
        col(event_time_col).alias("_time"),
        lit(1 if forward else -1).alias("_turn"),
        col(event_id_col).alias("_tie"),
        struct(*event_cols).alias("_event"),
    )
    # Salt with a hash so that rows with the same key and timestamp can go to different buckets.
    tagged_left_df = left_df.withColumns(
        {"_time": col(left_time_col), "_turn": lit(0), "_tie": xxhash64("*")}
    )
    timeline_df = tagged_left_df.unionByName(tagged_events_df, allowMissingColumns=True)
    matched_df = with_previous_value(
        timeline_df, [key], ["_time", "_turn", "_tie"], "_event", descending=forward
    )
    event_exprs = (
        f"if(_time IS NULL, NULL, previous__event.{name}) AS {name}"
        for name in event_cols
    )
    return matched_df.filter("_turn = 0").selectExpr(*left_df.columns, *event_exprs)
