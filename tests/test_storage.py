"""Tests for output tables, the model registry and the checkpoint directory, including crash recovery."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from wearlens import runtime, storage
from wearlens.catalog import jobs
from wearlens.errors import InputError
from wearlens.models.registry import ModelRegistry
from wearlens.plans.modelling.inspection import publish_model_versions
from wearlens.plans.monitoring.oversight import prediction_audit_trail
from wearlens.plans.monitoring.retention import ARCHIVED_TABLES, retention_archive
from wearlens.sources import outputs
from wearlens.sources.outputs import OutputTable, read_output
from wearlens.sources.tables import read_table

SCHEMA = "key bigint, value string"


def make_df(spark, **rows):
    return spark.createDataFrame(
        [(ord(key), value) for key, value in rows.items()], SCHEMA
    ).coalesce(1)


def collect_key_values(df):
    return sorted((chr(key), value) for key, value in df.collect())


def test_upsert_updates_and_deletes_rows_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "COMPACT_AFTER", 2)
    table = OutputTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert collect_key_values(table.read()) == []
    table.upsert(make_df(spark, a="1", b="1", c="1"), removed=make_df(spark, z=""))
    table.upsert(make_df(spark, a="2"), removed=make_df(spark, b=""))
    table.upsert(make_df(spark, a="3", d="3"), removed=make_df(spark, c=""))
    table.upsert(make_df(spark, b="4"))
    assert collect_key_values(read_output(spark, str(tmp_path))) == [
        ("a", "3"),
        ("b", "4"),
        ("d", "3"),
    ]
    assert collect_key_values(table.read(before=2)) == [("a", "2"), ("c", "1")]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), SCHEMA)
    for version, rows in ((0, {"a": "1"}), (1, {"b": "1"}), (1, {"b": "1"})):
        table.append(make_df(spark, **rows), version)
    assert collect_key_values(table.read()) == [("a", "1"), ("b", "1")]


def test_sorted_table_compaction_preserves_batch_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "COMPACT_AFTER", 2)
    table = OutputTable(spark, str(tmp_path), SCHEMA, sorted_by="key")
    for version in (0, 1, 2, 3, 3, 4, 5, 6):
        table.append(make_df(spark, **{"gfedcba"[version]: "1"}), version)
    assert collect_key_values(read_output(spark, str(tmp_path))) == [
        (key, "1") for key in "abcdefg"
    ]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 3
    assert collect_key_values(table.read(before=3)) == [(key, "1") for key in "efg"]
    assert collect_key_values(table.appended_since(3)) == [(key, "1") for key in "abcd"]


def test_rejects_write_with_stale_version(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_df(spark, a="1"))
    table.replace(make_df(spark, a="2"))
    for write in (table.upsert, table.append):
        with pytest.raises(InputError, match="already at write 1"):
            write(make_df(spark, a="3"), 0)


@pytest.mark.parametrize(
    ("batch", "stream"),
    [
        ("load_sensor_files", "stream_load_sensor_files"),
        ("dashboard_snapshot", "stream_dashboard_refresh"),
    ],
)
def test_batch_and_streaming_jobs_can_share_output_dir(
    spark, odd_dir, tmp_path, batch, stream
):
    jobs()[batch](spark, odd_dir, str(tmp_path))
    jobs()[batch](spark, odd_dir, str(tmp_path))
    writes_by_table = {table: set(table.iterdir()) for table in tmp_path.iterdir()}
    assert not jobs()[stream](spark, odd_dir, str(tmp_path)).isEmpty()
    assert all(
        set(table.iterdir()) == writes for table, writes in writes_by_table.items()
    )


def test_audit_trail_ingests_late_rows_and_retains_deleted_source_rows(
    spark, odd_dir, tmp_path
):
    names = ("prediction_log", "sensor_readings", "oversight_log", "training_runs")
    for step, subset in enumerate([slice(0, None, 2), slice(None), slice(1, None, 5)]):
        data_dir = write_tables(
            tmp_path / str(step),
            **{name: read_rows(odd_dir, name)[subset] for name in names},
        )
        audit_df = prediction_audit_trail(spark, data_dir, str(tmp_path))
    assert_same_rows(audit_df, run_reference_sql("prediction_audit_trail", odd_dir))
    assert spark.read.parquet(str(max((tmp_path / "audit_trail").iterdir()))).isEmpty()


def test_archive_deduplicates_overlapping_batches_and_preserves_records(
    spark, odd_dir, tmp_path
):
    tables = {name: read_rows(odd_dir, name) for name in ARCHIVED_TABLES}
    for step, subset in enumerate([slice(100, None), slice(200), slice(0)]):
        data_dir = write_tables(
            tmp_path / str(step),
            **{name: rows[subset] for name, rows in tables.items()},
        )
        manifest_df = retention_archive(spark, data_dir, str(tmp_path))
    assert_same_rows(manifest_df, run_reference_sql("retention_archive", odd_dir))
    for name, rows in tables.items():
        distinct_rows = {str(row): row for row in rows}
        assert_same_rows(
            read_output(spark, f"{tmp_path}/archived_{name}"),
            list(distinct_rows.values()),
        )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, a="1"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(99).selectExpr(
                "id AS key", "if(id = 98, raise_error('stop'), 'x') AS value"
            )
        )
    assert collect_key_values(table.read()) == [("a", "1")]
    table.replace(make_df(spark, b="2"))
    assert collect_key_values(table.read()) == [("b", "2")]


def test_published_model_versions_round_trip(spark, data_dir, tmp_path):
    trees = read_rows(data_dir, "forest_trees")
    model_ids = sorted({tree["model_id"] for tree in trees})
    publish_model_versions(spark, data_dir, str(tmp_path))
    versions = (
        publish_model_versions(spark, data_dir, str(tmp_path))
        .orderBy("model_id")
        .collect()
    )
    assert [(row.model_id, row.replaced_by) for row in versions] == list(
        zip(model_ids, [*model_ids[1:], None])
    )
    assert [row.model_role for row in versions] == ["backup"] * (len(model_ids) - 1) + [
        "current"
    ]
    assert versions[-1].saved_path == f"{tmp_path}/rf_model"
    trees_df = read_table(spark, data_dir, "forest_trees")
    for row in versions:
        node_counts = [
            len(tree["nodes"]) for tree in trees if tree["model_id"] == row.model_id
        ]
        assert (row.tree_count, row.node_count) == (len(node_counts), sum(node_counts))
        assert_same_rows(
            spark.read.parquet(row.saved_path),
            collect_rows(trees_df.filter(trees_df.model_id == row.model_id)),
        )


@pytest.mark.parametrize("renames_done", [0, 1])
def test_interrupted_publish_leaves_loadable_model(
    spark, odd_dir, tmp_path, monkeypatch, renames_done
):
    trees_df = read_table(spark, odd_dir, "forest_trees")
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(trees_df.filter("model_id = 2"))
    renames = iter([storage.rename] * renames_done + [Mock(side_effect=OSError)])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(storage, "rename", lambda *args: next(renames)(*args))
        registry.publish(trees_df.filter("model_id = 5"))
    assert registry.load_current().first().model_id == 2

    registry.publish(trees_df.filter("model_id = 5"))
    assert [
        spark.read.parquet(path).first().model_id for path in registry.saved_paths()
    ] == [2, 5]


@pytest.mark.parametrize(
    ("master", "configured"),
    [("yarn", "hdfs:///shared"), ("yarn", None), ("local[2]", None)],
)
def test_checkpoint_dir_is_required_except_in_local_mode(master, configured):
    session = Mock(
        **{
            "conf.get.return_value": configured,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    if master == "yarn" and not configured:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_checkpoint_dir(session)
    else:
        checkpoint_dir = runtime.get_checkpoint_dir(session)
        assert checkpoint_dir == configured or Path(checkpoint_dir).is_dir()
        session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_scope_removes_only_its_own_tables(spark):
    def materialize_scratch_file():
        return Path(
            urlparse(runtime.materialize(make_df(spark, a="1")).inputFiles()[0]).path
        )

    existing_file = materialize_scratch_file()
    with runtime.scratch_scope(spark):
        scoped_files = [
            materialize_scratch_file(),
            *runtime.run_concurrently(spark, materialize_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )
