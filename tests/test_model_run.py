"""End-to-end tests for the pipelines and the CLI."""

import random
from unittest.mock import Mock

import pytest

from tests.odd_tables import make_csv_export, make_reading
from tests.support import run_reference_sql
from wearlens import cli, stages
from wearlens.catalog import jobs
from wearlens.plans.modelling.runs import full_run_from_files, train_and_audit_run
from wearlens.reporting.dashboard import PAGE_READERS, run_health
from wearlens.sources.artifacts import read_latest_artifacts, read_run_folder
from wearlens.sources.outputs import read_output
from wearlens.sources.run_folder import RunFolder


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.slow
def test_rerun_overwrites_artifacts_and_continues_after_stage_failure(
    spark, odd_dir, tmp_path, monkeypatch, caplog
):
    reading_count = len(run_reference_sql("prepare_features", odd_dir))
    test_size = sum(
        row["split_name"] == "test"
        for row in run_reference_sql("stratified_split", odd_dir)
    )
    first_run = (
        train_and_audit_run(spark, odd_dir, str(tmp_path)).orderBy("stage_no").collect()
    )
    assert [row[:5] for row in first_run] == [
        ("prepare", 1, True, "ok", reading_count),
        ("train", 2, True, "ok", test_size),
        ("lime", 3, False, "ok", 20),
        ("shap", 4, False, "ok", 20),
        ("drift", 5, False, "ok", 11),
        ("fairness", 6, False, "ok", 3),
    ]
    assert all((tmp_path / row.artifact_path).exists() for row in first_run)

    monkeypatch.setattr(
        stages,
        "explain_cases_by_surrogate",
        Mock(side_effect=RuntimeError("out of luck")),
    )
    second_run = (
        train_and_audit_run(spark, odd_dir, str(tmp_path)).orderBy("stage_no").collect()
    )
    assert [row[:5] for row in second_run if row not in first_run] == [
        ("lime", 3, False, "failed", 0)
    ]
    assert "out of luck" in caplog.text
    run = RunFolder(spark, str(tmp_path))
    assert run.read_json("lime_meta.json")["explanations"] == []
    assert [
        spark.read.parquet(path).first().model_id for path in run.models.saved_paths()
    ] == [1, 2]
    assert read_output(spark, first_run[0].artifact_path).count() == reading_count

    health = run_health(
        read_latest_artifacts(read_run_folder(spark, run.folder), **PAGE_READERS)
    ).first()
    assert (health.has_data, health.model_state, health.explain_state) == (
        True,
        "available",
        "partial",
    )


@pytest.mark.slow
def test_full_run_summary_matches_artifacts(spark, data_root, tmp_path):
    [summary] = full_run_from_files(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    ).collect()
    class_counts = dict(
        read_output(spark, f"{tmp_path}/loaded_lines")
        .groupBy("machine_failure")
        .count()
        .collect()
    )
    test_size = round(class_counts[0] / 5) + round(class_counts[1] / 5)
    assert summary[:3] == (
        class_counts[0] + class_counts[1],
        class_counts[0] + class_counts[1] - test_size,
        test_size,
    )
    assert summary.test_accuracy >= 0.96 and summary.overall_recall >= 0.8
    assert (summary.monitored_features, summary.explainability) == (10, "LIME + SHAP")

    run = RunFolder(spark, str(tmp_path))
    fairness = run.read_json("fairness_report.json")
    assert summary.test_accuracy == run.read_json("model_metrics.json")["accuracy"]
    assert all(summary[name] == fairness[name] for name in summary.__fields__[4:10])
    assert summary.drifted_features == (
        tmp_path / "drift_report.csv"
    ).read_text().count(",True,")
    assert f"{summary.test_accuracy:.2%}" in (
        tmp_path / "compliance_report.md"
    ).read_text(encoding="utf-8")


@pytest.mark.slow
def test_cli_runs_end_to_end_from_csv_folder_to_report(spark, command, tmp_path):
    rng = random.Random(1)
    (tmp_path / "in").mkdir()
    for name in "LMH":
        speeds = [rng.randint(1200, 1800) for _ in range(60)]
        readings = [
            make_reading(1, machine_type=name, rpm=rpm, machine_failure=int(rpm < 1300))
            for rpm in speeds
        ]
        (tmp_path / "in" / f"{name}.csv").write_text(make_csv_export(readings))
    assert command("run", tmp_path / "in", tmp_path / "out") == 0
    report_path = tmp_path / "out" / "compliance_report.md"
    assert "| Explainability | LIME + SHAP |" in report_path.read_text(encoding="utf-8")

    assert (
        command("predict", tmp_path / "out", tmp_path / "in", tmp_path / "scored") == 0
    )
    scored_df = read_output(spark, f"{tmp_path}/scored/file_predictions")
    labelled_df = scored_df.join(
        read_output(spark, f"{tmp_path}/out/loaded_lines"), ["file_id", "line_no"]
    )
    assert (
        labelled_df.count() == 180
        and labelled_df.filter("predicted != machine_failure").count() < 5
    )

    # Simulate a human override logged after the run.
    (tmp_path / "out" / "alert_logs.csv").write_text(
        "timestamp,action,reason\n2025-01-01,OVERRIDE,probe was loose\n"
    )
    assert command("report", tmp_path / "out") == 0
    assert "probe was loose" in report_path.read_text(encoding="utf-8")


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "Type,Torque\nL,1\n",
        make_csv_export([make_reading(n) for n in range(5)]),
    ],
)
def test_invalid_input_exits_nonzero_without_report(command, tmp_path, text):
    if text is not None:
        (tmp_path / "in.csv").write_text(text)
    assert command("run", tmp_path / "in.csv", tmp_path / "out") == 1
    assert not list(tmp_path.glob("out/compliance_report*"))


def test_run_fails_and_logs_column_missing_from_all_files(command, tmp_path, caplog):
    (tmp_path / "in.csv").write_text(
        make_csv_export([make_reading(1)]).replace("Torque [Nm]", "Torque")
    )
    assert command("run", tmp_path / "in.csv", tmp_path / "out") == 1
    assert (
        "could be loaded; 1 file(s) refused as missing_columns: Torque [Nm]"
        in caplog.records[-1].message
    )


def test_report_succeeds_without_artifacts(command, tmp_path):
    assert command("report", tmp_path) == 0
    assert "| Explainability | Missing |" in (
        tmp_path / "compliance_report.md"
    ).read_text(encoding="utf-8")


def test_cli_runs_jobs_by_name(spark, command, odd_dir, tmp_path, capsys):
    assert command("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    assert (
        command("job", "retraining_overdue", odd_dir, tmp_path, "--as-of", "2020-01-01")
        == 0
    )
    assert (
        read_output(spark, f"{tmp_path}/retraining_overdue")
        .filter("due_reason = 'quarterly'")
        .isEmpty()
    )
    assert command("job", "dashboard_snapshot", odd_dir, tmp_path) == 0
    assert not read_output(spark, f"{tmp_path}/run_health").isEmpty()
    assert command("job", "dataset_summary", odd_dir, "--every", "1 minute") == 1
    assert command("job", "dataset_summary", odd_dir, "--max-train-rows", "500") == 1
    assert (
        command("job", "train_and_audit_run", tmp_path, "--max-train-rows", "500") == 1
    )
