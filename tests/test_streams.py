"""Tests that streaming results are independent of batching, arrival order, restarts and replays."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests import brute_force
from tests.odd_tables import leaf, make_reading, make_tree_row
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from wearlens import storage
from wearlens.catalog import jobs
from wearlens.domain import FEATURES
from wearlens.sources.outputs import read_output
from wearlens.streaming.machines import stream_failure_alerts, stream_machine_status
from wearlens.streaming.monitors import stream_dashboard_refresh
from wearlens.streaming.runner import TriggerSettings, prune_to_batch_id_ranges
from wearlens.streaming.serving import stream_retrain_and_serve

# Maps each streaming job to its result table, followed by its streaming source tables.
STREAMS = {
    "stream_load_sensor_files": ("file_ledger", "sensor_files"),
    "stream_derive_features": ("reading_features", "sensor_readings"),
    "stream_failure_alerts": ("alerts", "sensor_readings"),
    "stream_rule_alerts": ("daily_rule_alerts", "sensor_readings"),
    "stream_machine_status": ("machine_status", "sensor_readings"),
    "stream_drift_monitor": ("weekly_drift", "sensor_readings"),
    "stream_fairness_monitor": ("weekly_fairness", "sensor_readings", "prediction_log"),
    "stream_pending_approvals": ("approval_queue", "prediction_log", "oversight_log"),
    "stream_dashboard_refresh": ("plant_health", "run_artifacts"),
}
STREAMS_WITH_BASELINE = ("stream_failure_alerts", "stream_drift_monitor")


def run_until_crash(monkeypatch, run_stream, table_name):
    """Crash a stream right after it writes to its result table, before Spark commits the micro-batch."""
    original_write = storage.write_parquet

    def write_then_crash(df, path):
        original_write(df, path)
        if f"/{table_name}/" in path:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "write_parquet", write_then_crash)
        try:
            run_stream()
        except (StreamingQueryException, RuntimeError) as error:
            assert "power cut" in str(error)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_crash_match_single_batch(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    result_table, *sources = STREAMS[name]
    rng = random.Random(11)
    batches = [{source: [] for source in sources} for _ in range(4)]
    for source in sources:
        for row in read_rows(odd_dir, source):
            in_baseline = (
                name in STREAMS_WITH_BASELINE
                and row["ts"]
                and row["ts"] < datetime(2025, 4, 1)
            )
            (batches[0] if in_baseline else rng.choice(batches))[source].append(row)
    static_tables = {
        table: read_rows(odd_dir, table) for table in ("forest_trees", "training_runs")
    }
    data_dir = write_tables(tmp_path / "in", **static_tables, **batches[0])
    output_dir = str(tmp_path / "out")

    def run_stream():
        return jobs()[name](
            spark, data_dir, output_dir, pace=TriggerSettings(max_files=1)
        )

    run_stream()
    for batch in batches[1:3]:
        write_tables(data_dir, **batch)
    run_until_crash(monkeypatch, run_stream, result_table)
    write_tables(data_dir, **batches[3])
    expected = collect_rows(jobs()[name](spark, odd_dir))
    assert_same_rows(run_stream(), expected)
    assert_same_rows(read_output(spark, f"{output_dir}/{result_table}"), expected)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, sensor_readings=[make_reading(1), make_reading(2)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_machine_status,
            spark,
            data_dir,
            pace=TriggerSettings(every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(data_dir, sensor_readings=[make_reading(2), make_reading(3)])
            # The first call may return based on a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert [
        (row.readings, row.last_reading_id) for row in future.result().collect()
    ] == [(3, 3)]


def test_machine_status_prunes_timestamps_and_sensors_before_reading_id_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_stop = StreamingQuery.stop

    def explain_then_stop(query):
        query.explain()
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", explain_then_stop)
    stream_machine_status(
        spark, write_tables(tmp_path, sensor_readings=[make_reading(1)])
    )
    [projection] = re.findall(
        r"Exchange hashpartitioning\(reading_id.*\n.*Project (.*)",
        capsys.readouterr().out,
    )
    assert re.findall(r"(\w+)#\w+[,\]]", projection) == [
        "reading_id",
        "machine_id",
        "machine_failure",
    ]


def test_machine_status_handles_duplicates_late_readings_ties_and_nulls(
    spark, tmp_path
):
    def process_batch(*readings):
        data_dir = write_tables(tmp_path / "in", sensor_readings=list(readings))
        return stream_machine_status(spark, data_dir, str(tmp_path / "out")).collect()

    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    worn = make_reading(5, ts=late, tool_wear_min=550, machine_failure=None)
    assert process_batch() == []
    assert process_batch(worn, worn, make_reading(6, machine_id=2, ts=None)) == [
        (1, 1, 0, None, 5, late, 550, 2.0, True)
    ]
    assert process_batch(worn) == [(1, 1, 0, None, 5, late, 550, 2.0, True)]
    assert process_batch(make_reading(9, ts=early, machine_failure=1)) == [
        (1, 2, 1, early, 5, late, 550, 2.0, True)
    ]
    tied = make_reading(4, ts=late), make_reading(
        7, ts=late, tool_wear_min=None, machine_type=None
    )
    assert process_batch(*tied) == [(1, 4, 1, early, 7, late, None, 0.0, False)]


def test_readings_with_null_machine_id_share_one_status_row(spark, tmp_path):
    readings = [
        make_reading(1, machine_id=None),
        make_reading(2, machine_id=None) | {"reading_id": None},
    ]
    [status] = stream_machine_status(
        spark, write_tables(tmp_path, sensor_readings=readings * 2)
    ).collect()
    assert (status.machine_id, status.readings, status.last_reading_id) == (
        None,
        2,
        None,
    )


def test_alerts_use_baseline_fill_values(spark, data_dir):
    readings = run_reference_sql("features_before_filling", data_dir)
    fill_values = brute_force.fill_values(
        [row for row in readings if row["ts"] and row["ts"] < datetime(2025, 4, 1)]
    )
    imputed = [
        {
            name: fill_values[name] if row[name] is None else row[name]
            for name in FEATURES
        }
        for row in readings
    ]
    scores = brute_force.expected_forest_value(
        brute_force.load_current_trees(data_dir), brute_force.to_feature_arrays(imputed)
    )
    expected = [
        {name: row[name] for name in ("reading_id", "machine_id", "plant_id", "ts")}
        | {
            "failure_prob": score,
            "filled_features": sum(row[name] is None for name in FEATURES),
        }
        for row, score in zip(readings, scores)
        if score > 0.5
    ]
    assert_same_rows(stream_failure_alerts(spark, data_dir), expected)


def test_malformed_overwrites_revert_plant_to_previous_run_then_remove_it(
    spark, tmp_path
):
    runs = [
        {"run_id": n, "plant_id": 7, "started_at": datetime(2025, n, 1)} for n in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "in", training_runs=runs)
    snapshots = []
    # Synthetic metrics files; the last two are deliberately malformed.
    writes = [(1, '{"accuracy": 0.1}'), (2, '{"accuracy": 0.2}'), (2, "{"), (1, "")]
    for artifact_id, (run_id, body) in enumerate(writes):
        artifact = {
            "artifact_id": artifact_id,
            "run_id": run_id,
            "file_name": "model_metrics.json",
            "body": body,
        }
        dashboard_df = stream_dashboard_refresh(
            spark,
            write_tables(data_dir, run_artifacts=[artifact]),
            str(tmp_path / "out"),
        )
        snapshots.append(
            [
                (row.run_id, row.accuracy, row.runs_with_data)
                for row in dashboard_df.collect()
            ]
        )
    assert snapshots == [[(1, 0.1, 1)], [(2, 0.2, 2)], [(1, 0.1, 1)], []]


def test_range_pruning_skips_history_between_old_and_recent_ids(spark):
    history_df = spark.range(100_000).toDF("reading_id")
    batch_df = history_df.filter("reading_id = 5 OR reading_id >= 99000")
    assert prune_to_batch_id_ranges(history_df, batch_df).count() == 1001
    assert prune_to_batch_id_ranges(history_df, batch_df.limit(0)).count() == 0


def month(number):
    """Build a month of readings. Torque drifts in February; only retrained forests predict the low-rpm failures."""
    values = {
        "received_at": datetime(2025, number, 9),
        "torque_nm": 40.0 if number == 1 else 70.0,
    }
    return [
        make_reading(
            100 * number + n, rpm=1500 - 400 * (n % 2), machine_failure=n % 2, **values
        )
        for n in range(40)
    ]


def test_serving_continues_on_trigger_interval_after_backlog(spark, tmp_path):
    trees = [make_tree_row(1, 3, leaf(1.0, 0.0))]
    data_dir = write_tables(
        tmp_path / "in", forest_trees=trees, sensor_readings=month(1)[:30]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_retrain_and_serve,
            spark,
            data_dir,
            str(tmp_path),
            pace=TriggerSettings("1 second", 1),
        )
        while not (
            list(tmp_path.glob("served_predictions/*/_SUCCESS"))
            and spark.streams.active
            or future.done()
        ):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            write_tables(data_dir, sensor_readings=month(1))
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(row.reading_id for row in future.result().collect()) == list(
        range(100, 140)
    )
