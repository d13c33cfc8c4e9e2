"""Check that drift jobs over many groups keep task sizes bounded. The readings are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import input_file_name

from tests.odd_tables import make_reading
from tests.support import assert_same_rows, collect_rows, write_tables
from wearlens.operators import drift, ordered
from wearlens.plans.monitoring.drift import drift_by_machine
from wearlens.plans.monitoring.retraining import retraining_calendar
from wearlens.runtime import materialize


@pytest.fixture
def assert_folds_in_small_tasks(spark, tmp_path, monkeypatch):
    """Check task sizes under skew: one group has half the readings, so its ties must be merged across many tasks."""
    groups = {n: n % 2 * (n % 5) for n in range(600)}
    readings = [
        make_reading(
            n,
            machine_id=group,
            plant_id=group,
            ts=datetime(2025, 1 + n // 100, 1),
            rpm=1000 + n % 97 + n // 9,
        )
        for n, group in groups.items()
    ]
    data_dir = write_tables(tmp_path, sensor_readings=readings)
    task_sizes = []

    def record_task_sizes(df):
        materialized_df = materialize(df)
        if "value" in df.columns:
            task_sizes.extend(
                size
                for _, size in materialized_df.groupBy(input_file_name())
                .count()
                .collect()
            )
        return materialized_df

    def check(job):
        expected = collect_rows(job(spark, data_dir))
        monkeypatch.setattr(drift, "VALUES_PER_TASK", 250)
        monkeypatch.setattr(ordered, "materialize", record_task_sizes)
        assert_same_rows(job(spark, data_dir), expected)
        assert (
            len(task_sizes) > int(spark.conf.get("spark.sql.shuffle.partitions"))
            and max(task_sizes) <= 250
        )

    return check


def test_drift_by_machine_bounds_task_size(assert_folds_in_small_tasks):
    assert_folds_in_small_tasks(drift_by_machine)


def test_retraining_calendar_bounds_task_size(assert_folds_in_small_tasks):
    assert_folds_in_small_tasks(retraining_calendar)
