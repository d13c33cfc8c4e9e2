"""Test drift statistics and sketches against brute-force results computed from sorted lists."""

import csv
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.odd_tables import make_reading
from tests.support import assert_same_rows, write_tables
from wearlens import stages
from wearlens.domain import FEATURES, SENSORS
from wearlens.functions.kolmogorov import small_sample_p_value
from wearlens.plans.monitoring import drift
from wearlens.plans.monitoring.retraining import retraining_calendar
from wearlens.sources.run_folder import RunFolder


def ks_statistics_by(data_dir, group_col):
    values = brute_force.measured_values(
        data_dir,
        lambda row: row["ts"]
        and (row[group_col], row["feature"], row["ts"] >= datetime(2025, 4, 1)),
    )
    for group, feature, is_recent in list(values):
        if is_recent and (baseline := values[group, feature, False]):
            recent = values[group, feature, True]
            row = {
                group_col: group,
                "feature": feature,
                "baseline_count": len(baseline),
                "recent_count": len(recent),
            }
            yield row, brute_force.ks_statistic(baseline, recent)


def p_values(spark, cases):
    df = spark.createDataFrame(cases, "d double, n bigint, m bigint")
    return [p for (p,) in df.select(small_sample_p_value("d", "n", "m")).collect()]


def test_exact_p_values_match_permutation_test(spark):
    for n, m in ((1, 1), (1, 6), (4, 4), (7, 5)):
        ranks = set(range(n + m))
        ks_stats = [
            brute_force.ks_statistic(sample, ranks - set(sample))
            for sample in combinations(ranks, n)
        ]
        thresholds = sorted({0.0, *ks_stats})
        expected = [
            sum(stat >= threshold - 1e-12 for stat in ks_stats) / len(ks_stats)
            for threshold in thresholds
        ]
        assert p_values(
            spark, [(threshold, n, m) for threshold in thresholds]
        ) == pytest.approx(expected, abs=1e-12)


def test_exact_p_values_stay_accurate_for_large_samples(spark):
    cases = [(0.05, 600, 1000), (0.2, 600, 1000), (0.25, 20, 10_000), (1.0, 3, 10_000)]
    assert p_values(spark, cases) == pytest.approx(
        [brute_force.exact_p_value(*case) for case in cases], abs=1e-9
    )
    boundary_cases = [
        (d, 10_000, m) for d in (0.005, 0.02, 0.055, 0.9) for m in (9_000, 10_000)
    ]
    asymptotic_p_values = [
        brute_force.limiting_p_value(*case) for case in boundary_cases
    ]
    assert p_values(spark, boundary_cases) == pytest.approx(
        asymptotic_p_values, abs=0.002
    )
    assert p_values(spark, [(0.3, 20, 10_001)]) == pytest.approx(
        [brute_force.limiting_p_value(0.3, 20, 10_001)]
    )


def test_drift_by_machine(spark, data_dir):
    expected = []
    for row, statistic in ks_statistics_by(data_dir, "machine_id"):
        if row["feature"] in SENSORS:
            sizes = row["baseline_count"], row["recent_count"]
            p = (
                brute_force.exact_p_value
                if max(sizes) <= 10_000
                else brute_force.limiting_p_value
            )(statistic, *sizes)
            expected.append(row | {"ks_statistic": statistic, "p_value": p})
    result = drift.drift_by_machine(spark, data_dir)
    assert_same_rows(
        result.filter("drift_detected = (p_value < 0.05)").drop("drift_detected"),
        expected,
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write baseline and recent samples for one plant and machine type, each several times the sketch capacity."""
    rng = random.Random(2)
    readings = [
        make_reading(
            n,
            ts=datetime(2025, 1 + 6 * (n % 2), 1),
            torque_nm=rng.gauss(40 + n % 2, 10),
            air_temp_k=rng.random(),
        )
        for n in range(80_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), sensor_readings=readings)


def test_error_bounds_hold_when_sketch_capacity_is_exceeded(spark, crowded_dir):
    test_approximate_distance_keeps_its_bound(spark, crowded_dir)
    test_approximate_quartiles_keep_their_rank_error(spark, crowded_dir)


def test_approximate_distance_keeps_its_bound(spark, data_dir):
    ks_stats = ks_statistics_by(data_dir, "machine_type")
    expected = [
        row | {"ks_estimate": value}
        for row, value in ks_stats
        if row["machine_type"] in ("L", "M", "H")
    ]
    assert_same_rows(
        drift.approx_drift_by_type(spark, data_dir), expected, tolerance=0.005
    )


def test_approximate_quartiles_keep_their_rank_error(spark, data_dir):
    groups = brute_force.measured_values(
        data_dir, lambda row: (row["plant_id"], row["feature"])
    )
    rows = drift.approx_feature_quartiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in groups if key[1] != "type_code"
    )
    for row in rows:
        values = sorted(groups[row[:2]])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.min_value <= row.q25 <= row.q50 <= row.q75 <= row.max_value
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1
            )


def test_retraining_calendar(spark, data_dir):
    values = brute_force.measured_values(
        data_dir,
        lambda row: row["ts"]
        and (row["plant_id"], row["ts"].date().replace(day=1), row["feature"]),
    )
    months_by_plant = defaultdict(set)
    for plant, month, _ in values:
        months_by_plant[plant].add(month)
    expected = []
    for plant in months_by_plant:
        baseline, *later_months = sorted(months_by_plant[plant])
        expected.append((plant, baseline, None, None, None, "initial"))
        for month in later_months:
            sample_pairs = [
                (values[plant, baseline, name], values[plant, month, name])
                for name in FEATURES
            ]
            ks_tests = [
                (brute_force.ks_statistic(a, b), len(a), len(b))
                for a, b in sample_pairs
                if a and b
            ]
            drifted_count = sum(
                brute_force.limiting_p_value(*ks_test) < 0.05 for ks_test in ks_tests
            )
            age_months = (
                12 * (month.year - baseline.year) + month.month - baseline.month
            )
            decision = (
                "drift"
                if drifted_count > 3
                else "quarterly" if age_months >= 3 else "keep"
            )
            status = (
                "good"
                if drifted_count <= 1
                else "warning" if drifted_count <= 3 else "error"
            )
            expected.append((plant, month, baseline, drifted_count, status, decision))
            baseline = baseline if decision == "keep" else month
    result = retraining_calendar(spark, data_dir)
    assert_same_rows(result, [dict(zip(result.columns, row)) for row in expected])


def test_retraining_updates_baseline(spark, tmp_path):
    torque_by_month = {1: 40, 2: 40, 3: 90, 4: 90, 8: 90, 9: 90}
    readings = [
        make_reading(
            100 * month + n, ts=datetime(2025, month, 5), torque_nm=torque + n / 10
        )
        for month, torque in torque_by_month.items()
        for n in range(30)
    ]
    calendar_df = retraining_calendar(
        spark, write_tables(tmp_path, sensor_readings=readings)
    ).orderBy("month_start")
    assert [
        (row.baseline_month, row.drifted, row.decision) for row in calendar_df.collect()
    ] == [
        (None, None, "initial"),
        (date(2025, 1, 1), 0, "keep"),
        (date(2025, 1, 1), 4, "drift"),
        (date(2025, 3, 1), 0, "keep"),
        (date(2025, 3, 1), 0, "quarterly"),
        (date(2025, 8, 1), 0, "keep"),
    ]


def test_untestable_column_does_not_abort_drift_report(spark, tmp_path):
    split_df = spark.range(200).select(
        expr("if(id < 100, 'train', 'test') AS split_name"),
        expr("id AS rising"),
        expr("if(id = 7, raise_error('sensor fault'), id) AS faulty"),
        expr("string(id) AS text"),
    )
    stages.compare_train_and_test(
        split_df, RunFolder(spark, str(tmp_path)), ["rising", "faulty", "text"]
    )
    report_rows = list(
        csv.DictReader((tmp_path / "drift_report.csv").read_text().splitlines())
    )
    assert [
        "sensor fault" in row["error"] if row["error"] else None for row in report_rows
    ] == [None, True, None]
    assert [
        (row["feature"], row["drift_detected"], row["ks_statistic"], row["note"])
        for row in report_rows
    ] == [
        ("rising", "True", "1.0", ""),
        ("faulty", "False", "", "not testable"),
        ("text", "False", "", "non-numeric"),
    ]
