"""Tests for the operators that replace windows, sorts and percentiles on large groups."""

import hashlib
import random
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, spark_partition_id

from tests.support import assert_same_rows, collect_rows
from wearlens.operators import ordered, quantiles, split
from wearlens.operators.encoding import apply_type_codes, fit_type_codes

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Skewed data with a hot key (2/3 of rows), a null key, and a sparse ``mark`` that is all null in some buckets."""
    return spark.range(900).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 5 WHEN id % 2 = 0 THEN id % 11 END AS key",
        "id * 7919 % 900 AS place",
        "id % 4 AS amount",
        "CASE WHEN id % 151 = 0 THEN id END AS mark",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_range_bucketed_operators_match_window_functions(skewed, keys, descending):
    window = Window.partitionBy(*keys)
    ordered_window = window.orderBy(desc("place") if descending else "place")
    total = F.sum("amount")
    sums_df = skewed.withColumns(
        {
            "amount_running": total.over(ordered_window),
            "amount_total": total.over(window),
        }
    )
    assert_same_rows(
        ordered.running_sums(skewed, keys, ["place"], ["amount"], descending),
        collect_rows(sums_df),
    )

    previous_mark = last("mark", ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marks_df = skewed.withColumn("previous_mark", previous_mark)
    assert_same_rows(
        ordered.with_previous_value(skewed, keys, ["place"], "mark", descending),
        collect_rows(marks_df),
    )


def test_hot_key_is_split_into_balanced_partitions(spark, skewed):
    sizes = (
        ordered._assign_range_buckets(skewed, ["key"], ["place"])
        .one_per_task.groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(sizes) == min(spark.sparkContext.defaultParallelism, 8)
    assert max(size for _, size in sizes) < 2 * 900 / len(sizes)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rng = random.Random(3)
    keys = [1, 1, 1, 2, 3, None]
    times = [10] * 10 + list(range(20)) + [None]
    rows = [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(400)]
    events = [
        (event_id, rng.choice(keys[2:]), rng.choice(times)) for event_id in range(30)
    ]
    expected = []
    for row_id, key, ts in rows:
        matches = [
            (event_ts, event_id)
            for event_id, k, event_ts in events
            if None not in (key, ts, event_ts) and k == key
        ]
        after = [e for e in matches if e[0] >= ts]
        before = [e for e in matches if e[0] <= ts]
        event_ts, event_id = (
            min(after, default=(None, None))
            if forward
            else max(before, default=(None, None))
        )
        expected.append(
            {
                "number": row_id,
                "key": key,
                "at": ts,
                "event": event_id,
                "happened": event_ts,
            }
        )
    joined_df = ordered.as_of_join(
        spark.createDataFrame(rows, "number int, key int, at int"),
        spark.createDataFrame(events, "event int, key int, happened int"),
        *("key", "at", "happened", "event", forward),
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("cells", [4, quantiles.CELLS_PER_SPAN])
def test_exact_quantiles(spark, monkeypatch, cells):
    monkeypatch.setattr(quantiles, "CELLS_PER_SPAN", cells)
    rng = np.random.default_rng(5)
    columns = {
        "spread": rng.normal(0, 1000, 1000),
        "ties": rng.integers(0, 3, 1000).astype(float),
        "neighbours": 300 + rng.integers(0, 50, 1000) * np.spacing(300.0),
        "huge": np.append(rng.uniform(1e12, 1e13, 997), [1e300, inf, -inf]),
        "gaps": np.array([1, 2, 3, 10] + [nan] * 996),
    }
    df = (
        spark.createDataFrame(
            np.column_stack(list(columns.values())).tolist(), list(columns)
        )
        .coalesce(2)
        .cache()
    )
    probabilities = [0.1, 0.25, 0.5, 0.75]
    histograms = quantiles.Histograms(
        df.selectExpr("*", "double(NULL) AS empty"), [*columns, "empty"]
    )
    actual = histograms.quantiles(probabilities)
    df.unpersist()
    assert (histograms.count("gaps"), histograms.count("ties", 0)) == (
        4,
        sum(columns["ties"] == 0),
    )
    assert list(actual) == list(columns)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.nanquantile(values, probabilities), rel=1e-15
        )


@pytest.mark.parametrize("digits", [1, split.DIGITS_PER_PASS])
@pytest.mark.parametrize(
    ("sound", "failed"), [(5000, 333), (13, 2), (12, 1), (40, 0), (1, 1)]
)
def test_holdout_selects_first_20_percent_in_hash_order(
    spark, monkeypatch, digits, sound, failed
):
    monkeypatch.setattr(split, "DIGITS_PER_PASS", digits)
    labelled_df = spark.range(sound + failed).selectExpr(
        "id AS reading_id", f"int(id < {failed}) AS machine_failure"
    )
    strata = (
        [range(sound + failed)]
        if 1 in (sound, failed)
        else [range(failed), range(failed, sound + failed)]
    )
    expected = set()
    for ids in strata:
        expected.update(
            sorted(ids, key=lambda n: hashlib.md5(f"42|{n}".encode()).digest())[
                : round(len(ids) / 5)
            ]
        )
    holdout = split.stratified_holdout(labelled_df)
    assert {
        row.reading_id for row in labelled_df.filter(holdout.is_held_out).collect()
    } == expected
    assert (holdout.test_size, holdout.train_size) == (
        len(expected),
        sound + failed - len(expected),
    )


def test_fitted_type_codes_apply_to_new_readings(spark):
    schema = "machine_type string, tool_wear_min bigint, torque_nm double"
    codes = fit_type_codes(
        spark.createDataFrame([(name, 0, 0.0) for name in "LLMH"], schema)
    )
    encoded_df = apply_type_codes(
        spark.createDataFrame([("H", 110, 50.0), ("X", 110, 50.0)], schema), codes
    )
    assert {row[3:] for row in encoded_df.collect()} == {
        (0, 11000, 0.5),
        (None, None, 0.0),
    }
