"""Test report and dashboard tables against the same artifacts read with Python's JSON and CSV parsers."""

import csv
import io
import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from tests.support import assert_same_rows, read_rows, write_tables
from wearlens.catalog import jobs
from wearlens.plans.reports.overviews import compliance_report
from wearlens.reporting.document import render_report
from wearlens.reporting.sections import DISPLAY_NAMES
from wearlens.sources.artifacts import (
    DRIFT_FILE,
    EXPECTED_FILES,
    FAIRNESS_FILE,
    LIME_FILE,
    METRICS_FILE,
    MODEL_FILE,
    OVERSIGHT_FILE,
    SHAP_FILE,
)
from wearlens.sources.outputs import read_output

OVERALL_METRICS = ("overall_precision", "overall_recall", "overall_f1")
TYPE_RATES = {
    "precision_score": "precision",
    "recall_score": "recall",
    "accuracy": "accuracy",
    "f1_score": "f1_score",
}
TYPE_RATES |= {
    f"{kind}_rate": f"{kind}_rate" for kind in ("actual_failure", "predicted_failure")
}
TYPE_RATES |= {
    f"{kind}_rate": f"{kind}_rate" for kind in ("false_positive", "false_negative")
}


def parse_json(text):
    try:
        document = json.loads(text)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def parse_csv(text):
    # Append a sentinel line to detect an unclosed quote, which would consume it as part of the field.
    *rows, last_row = (
        row for row in csv.reader(io.StringIO(text + "\nend", newline="")) if row
    )
    if last_row != ["end"] or any(len(row) > len(rows[0]) for row in rows):
        return []
    return [
        {name: field or None for name, field in zip(rows[0], row + [""] * len(rows[0]))}
        for row in rows[1:]
    ]


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def format_percent(fraction):
    return f"{fraction * 100:.2f}%"


class Run:
    """A run's artifact writes. Indexing by file name returns the parsed content of the latest write."""

    def __init__(self):
        self.writes = defaultdict(list)
        self.registration = None

    def last(self, name):
        return max(
            self.writes[name], key=lambda artifact: artifact["artifact_id"], default={}
        )

    def __getitem__(self, name):
        return (parse_json if name.endswith(".json") else parse_csv)(
            self.last(name).get("body") or ""
        )


def load_runs(data_dir):
    runs = defaultdict(Run)
    for artifact in read_rows(data_dir, "run_artifacts"):
        runs[artifact["run_id"]].writes[artifact["file_name"]].append(artifact)
    for row in read_rows(data_dir, "training_runs"):
        runs[row["run_id"]].registration = row
    return runs


def runs_by_plant(data_dir):
    plant_runs = defaultdict(list)
    registered_runs = [run for run in load_runs(data_dir).values() if run.registration]
    for run in sorted(
        registered_runs,
        key=lambda run: (run.registration["started_at"], run.registration["run_id"]),
    ):
        plant_runs[run.registration["plant_id"]].append(run)
    return plant_runs


def inventory(run):
    for name in EXPECTED_FILES:
        yield {
            "file_name": name,
            "writes": len(run.writes[name]),
            "available": bool(run.writes[name]),
            "readable": bool(run[name]) if name.endswith((".json", ".csv")) else None,
            "artifact_id": run.last(name).get("artifact_id"),
            "written_at": run.last(name).get("written_at"),
        }


def drift_table(run):
    for record_no, record in enumerate(run[DRIFT_FILE], 1):
        stats = {
            name: number(record.get(name))
            for name in ("p_value", "train_mean", "test_mean")
        }
        yield stats | {
            "record_no": record_no,
            "feature": record.get("feature"),
            "drift_detected": {"True": True, "False": False}.get(
                record.get("drift_detected")
            ),
            "drift_label": {"True": "Drift Detected", "False": "No Drift"}.get(
                record.get("drift_detected")
            ),
            "p_value_text": (
                "N/A" if stats["p_value"] is None else f"{stats['p_value']:.4f}"
            ),
            "in_report": record_no <= 10,
        }


def drift_status(run):
    if flags := [
        record["drift_detected"]
        for record in run[DRIFT_FILE]
        if "drift_detected" in record
    ]:
        pct = 100 * flags.count("True") / len(flags)
        counts = {
            "monitored": len(flags),
            "drifted": flags.count("True"),
            "drift_pct": pct,
        }
        yield counts | {
            "light": ["good", "warning", "error"][(pct > 10) + (pct > 30)],
            "retrain": pct > 30,
        }


def untested_features(run):
    tested = [
        record
        for record in run[DRIFT_FILE]
        if not (record.get("error") or record.get("note"))
    ]
    flags = [
        record["drift_detected"] for record in tested if "drift_detected" in record
    ]
    stats = {
        "tested": len(tested),
        "tested_drift_pct": 100 * flags.count("True") / len(flags) if flags else None,
    }
    for record_no, record in enumerate(run[DRIFT_FILE], 1):
        if cause := record.get("error") or record.get("note"):
            outcome = {
                "outcome": "failed" if record.get("error") else "skipped",
                "cause": cause,
            }
            yield {
                "record_no": record_no,
                "feature": record.get("feature"),
            } | outcome | stats


def type_comparison(run):
    by_type = run[FAIRNESS_FILE].get("by_type", {})
    for name in (name for name in "LMH" if name in by_type):
        metrics = {
            column: by_type[name].get(json_key, 0)
            for column, json_key in TYPE_RATES.items()
        }
        yield {
            "machine_type": name,
            "sample_size": by_type[name].get("sample_size"),
        } | metrics


def fairness_table(run):
    for row_no, row in enumerate(type_comparison(run), 1):
        yield {"machine_type": row["machine_type"], "row_no": row_no} | {
            n: format_percent(row[n]) for n in TYPE_RATES
        }


def fnr_disparity(run):
    if analysis := run[FAIRNESS_FILE].get("fnr_analysis"):
        failures = defaultdict(int)
        for row in type_comparison(run):
            failures[row["machine_type"]] = math.floor(
                (row["sample_size"] or 0) * row["actual_failure_rate"] + 0.5
            )
        yield {
            **{
                f"fnr_{name.lower()}": analysis.get("fnr_by_type", {}).get(name)
                for name in "LMH"
            },
            **{
                name: analysis.get(name, 0)
                for name in ("min_fnr", "max_fnr", "fnr_difference")
            },
            "fnr_ratio": analysis.get("fnr_ratio", 1),
            "h_failures": failures["H"],
            "l_failures": failures["L"],
            "scarcity_ratio": failures["L"] / failures["H"] if failures["H"] else None,
        }


def rank_features(importances):
    return {
        name: rank
        for rank, name in enumerate(
            sorted(importances, key=lambda name: -importances[name]), 1
        )
    }


def top_importances(run):
    importances = run[METRICS_FILE].get("feature_importance", {})
    sum_check = {
        "importance_sum": sum(importances.values()),
        "sum_ok": abs(sum(importances.values()) - 1) <= 0.01,
    }
    for name, rank in list(rank_features(importances).items())[:5]:
        row = {
            "rank_no": rank,
            "feature": name,
            "display_name": DISPLAY_NAMES.get(name, name),
        }
        yield row | {
            "importance": importances[name],
            "importance_pct": 100 * importances[name],
        } | sum_check


def rankings(run):
    model, shap = run[METRICS_FILE].get("feature_importance", {}), run[SHAP_FILE].get(
        "global_importance", {}
    )
    if "Type (L/M/H)" not in model:
        model = {
            "Type (L/M/H)" if name == "Type_encoded" else name: value
            for name, value in model.items()
        }
    for name in model | shap:
        model_rank = rank_features(model).get(name)
        shap_rank = rank_features(shap).get(name)
        yield {
            "feature": name,
            "model_importance": model.get(name),
            "model_rank": model_rank,
            "shap_importance": shap.get(name),
            "shap_rank": shap_rank,
            "rank_gap": model_rank and shap_rank and shap_rank - model_rank,
            "shap_top_five": shap_rank in range(1, 6),
        }


def top_entries(entries, sort_key):
    return enumerate(
        sorted(entries, key=lambda entry: -abs(entry.get(sort_key, 0)))[:5], 1
    )


def lime_terms(run):
    for case_no, case in enumerate(run[LIME_FILE].get("explanations", []), 1):
        fields = {
            name: case.get("prediction", {}).get(name, 0)
            for name in ("no_failure_prob", "failure_prob")
        }
        fields |= {
            "case_no": case_no,
            "sample_type": case.get("sample_type", "unknown").upper(),
        }
        for rank_no, entry in top_entries(case.get("explanations", []), "importance"):
            yield fields | {
                "rank_no": rank_no,
                "term": entry.get("feature"),
                "importance": entry.get("importance", 0),
            }


def shap_terms(run):
    for case_no, case in zip((1, 2), run[SHAP_FILE].get("explanations", [])):
        base_value = case.get("base_value")
        for rank_no, entry in top_entries(
            case.get("feature_contributions", []), "shap_value"
        ):
            yield {
                "case_no": case_no,
                "rank_no": rank_no,
                "sample_type": case.get("sample_type", "unknown"),
                "feature": entry.get("feature", "Unknown"),
                "shap_value": entry.get("shap_value", 0),
                "base_value": (
                    [None, *base_value[:2]][-1]
                    if isinstance(base_value, list)
                    else base_value
                ),
                "failure_prob": case.get("prediction", {}).get("failure_prob", 0),
            }


def coverage(run):
    for explainer, meta in (("lime", run[LIME_FILE]), ("shap", run[SHAP_FILE])):
        is_global = explainer == "shap" and (
            meta.get("global_importance") or meta.get("shap_available")
        )
        yield {
            "explainer": explainer,
            "features_analyzed": len(meta.get("feature_names", [])),
            "cases_explained": len(meta.get("explanations", [])),
            "class_names": ", ".join(meta.get("class_names", [])),
            "coverage": (
                "cases"
                if meta.get("explanations")
                else "global_only" if is_global else "none"
            ),
        }


def oversight_entries(run):
    column_mapping = {"logged_text": "timestamp", "review_action": "action"}
    column_mapping |= {
        name: name for name in ("reason", "model_prediction", "human_decision")
    }
    for record_no, record in zip((1, 2, 3), run[OVERSIGHT_FILE]):
        fields = {
            column: record.get(csv_col) for column, csv_col in column_mapping.items()
        }
        yield {
            "record_no": record_no,
            "total_decisions": len(run[OVERSIGHT_FILE]),
        } | fields


def summary(run):
    metric_names = ("overall_accuracy", *OVERALL_METRICS, "demographic_parity")
    row = dict.fromkeys(["test_accuracy", *metric_names, "equity"], "N/A") | {
        "drift": "N/A (0/0 features)"
    }
    if metrics := run[METRICS_FILE]:
        row["test_accuracy"] = format_percent(metrics.get("accuracy", 0))
    if fairness := run[FAIRNESS_FILE]:
        row |= {name: format_percent(fairness.get(name, 0)) for name in metric_names}
        row["equity"] = (
            "Bias Detected" if fairness.get("bias_detected") else "No major bias"
        )
    for status in drift_status(run):
        row["drift"] = "{drift_pct:.1f}% ({drifted}/{monitored} features)".format(
            **status
        )
    methods = [
        entry["explainer"].upper()
        for entry in coverage(run)
        if entry["coverage"] != "none"
    ]
    yield row | {
        "explainability": ["Missing", "{} only", "{} + {}"][len(methods)].format(
            *methods
        )
    }


def health(run):
    metrics = run[METRICS_FILE]
    fairness = run[FAIRNESS_FILE]
    explainer_count = bool(run[LIME_FILE].get("explanations")) + bool(
        run[SHAP_FILE].get("shap_available")
    )
    fairness_state = "biased" if fairness.get("bias_detected") else "fair"
    fields = {
        "accuracy": metrics.get("accuracy", 0),
        **{name: fairness.get(name, 0) for name in OVERALL_METRICS},
        "model_state": "available" if run.writes[MODEL_FILE] else "missing",
        "explain_state": ["none", "partial", "full"][explainer_count],
        "drift_state": next(
            ("drift" if row["drifted"] else "no_drift" for row in drift_status(run)),
            "unavailable",
        ),
        "fairness_state": fairness_state if "by_type" in fairness else "unavailable",
    }
    yield (
        {"has_data": True} | fields
        if metrics or fairness
        else {"has_data": False} | dict.fromkeys(fields)
    )


REFERENCES_FOR_RUNS_WITH_FILES = {
    "report_drift_table": drift_table,
    "report_drift_status": drift_status,
    "drift_test_failures": untested_features,
    "report_fairness_table": fairness_table,
    "report_fnr_disparity": fnr_disparity,
    "report_top_importances": top_importances,
    "importance_rankings": rankings,
    "report_lime_terms": lime_terms,
    "report_shap_terms": shap_terms,
    "report_oversight_entries": oversight_entries,
    "dashboard_type_comparison": type_comparison,
}
REFERENCES_FOR_REGISTERED_RUNS = {
    "artifact_inventory": inventory,
    "explanation_coverage": coverage,
    "compliance_report": summary,
    "dashboard_snapshot": health,
}


@pytest.mark.parametrize(
    ("name", "rows_of_run"),
    [*REFERENCES_FOR_RUNS_WITH_FILES.items(), *REFERENCES_FOR_REGISTERED_RUNS.items()],
)
def test_per_run_tables_match_reference(spark, data_dir, name, rows_of_run):
    runs = {
        key: run
        for key, run in load_runs(data_dir).items()
        if run.registration or name in REFERENCES_FOR_RUNS_WITH_FILES
    }
    expected = [
        {"run_id": run_id} | row
        for run_id, run in runs.items()
        for row in rows_of_run(run)
    ]
    assert expected
    assert_same_rows(jobs()[name](spark, data_dir), expected)


def test_run_history(spark, data_dir):
    expected = []
    for runs in runs_by_plant(data_dir).values():
        last_evaluated = None
        for run in runs:
            metrics, fairness = run[METRICS_FILE], run[FAIRNESS_FILE]
            row = run.registration | {
                "audited_text": fairness.get("timestamp"),
                "accuracy_change": None,
            }
            row |= {
                name: metrics.get(name)
                for name in ("accuracy", "train_size", "test_size", "dataset_size")
            }
            row |= {
                name: fairness.get(name)
                for name in ("overall_accuracy", "demographic_parity", "bias_detected")
            }
            row["previous_run_id"] = last_evaluated and last_evaluated["run_id"]
            if row["accuracy"] is not None:
                row["accuracy_change"] = (
                    last_evaluated and row["accuracy"] - last_evaluated["accuracy"]
                )
                last_evaluated = row
            expected.append(row)
    assert_same_rows(jobs()["run_history"](spark, data_dir), expected)


def test_retraining_overdue(spark, data_dir):
    plant_runs = runs_by_plant(data_dir)
    readings = {
        row["reading_id"]: row for row in read_rows(data_dir, "sensor_readings")
    }.values()
    expected = []
    for plant_id in {row["plant_id"] for row in readings} | set(plant_runs):
        last_run = plant_runs[plant_id][-1] if plant_runs[plant_id] else Run()
        run_id, started_at = (
            (last_run.registration or {}).get(name) for name in ("run_id", "started_at")
        )
        pct = next((status["drift_pct"] for status in drift_status(last_run)), None)
        new_readings = [
            r
            for r in readings
            if r["plant_id"] == plant_id
            and r["ts"]
            and r["ts"] > (started_at or datetime.min)
        ]
        labels = [
            row["machine_failure"]
            for row in new_readings
            if row["machine_failure"] in (0, 1)
        ]
        reasons = {"never_trained": not started_at, "drift": (pct or 0) > 30}
        reasons |= {
            "quarterly": started_at and started_at < datetime(2025, 10, 1),
            "not_due": True,
        }
        expected.append(
            {
                "plant_id": plant_id,
                "last_run_id": run_id,
                "last_started_at": started_at,
                "drift_pct": pct,
            }
            | {"new_labelled": len(labels), "new_failures": sum(labels)}
            | {
                "due_reason": next(
                    reason for reason, applies in reasons.items() if applies
                )
            }
        )
    assert_same_rows(jobs()["retraining_overdue"](spark, data_dir), expected)


def test_dashboard_stream_returns_latest_run_with_data_per_plant(spark, data_dir):
    result_df = jobs()["stream_dashboard_refresh"](spark, data_dir)
    expected = []
    for runs in runs_by_plant(data_dir).values():
        if runs_with_data := [
            run.registration | row
            for run in runs
            for row in health(run)
            if row["has_data"]
        ]:
            latest = runs_with_data[-1] | {"runs_with_data": len(runs_with_data)}
            expected.append({name: latest[name] for name in result_df.columns})
    assert_same_rows(result_df, expected)


def test_written_reports_are_complete_timestamped_and_list_missing_files(
    spark, odd_dir, tmp_path, caplog
):
    compliance_report(spark, odd_dir, str(tmp_path))
    runs = load_runs(odd_dir)
    for report in read_output(spark, f"{tmp_path}/compliance_reports").collect():
        run = runs[report.run_id]
        age = datetime.now(timezone.utc) - report.created_at_utc.replace(
            tzinfo=timezone.utc
        )
        assert 0 <= age.total_seconds() < 600
        assert set(report.missing_files) == {
            row["file_name"] for row in inventory(run) if row["readable"] is False
        }
        assert [row.asDict() for row in report.equity.by_type] == list(
            fairness_table(run)
        )
        assert [row.asDict() for row in report.oversight or ()] == list(
            oversight_entries(run)
        )
        assert report.summary.drift in render_report(report)
    assert f"{METRICS_FILE} is missing or broken" in caplog.text


def test_error_overrides_note_and_first_duplicate_column_is_used(spark, tmp_path):
    # Synthetic drift file.
    body = 'note,error,feature,drift_detected,error\nn,"no ""rpm"",\nsorry",a,True,\n ,,b\n,,c,True,x\n,,d,true\n'
    artifact = {"artifact_id": 1, "run_id": 9, "file_name": DRIFT_FILE, "body": body}
    assert sorted(
        jobs()["drift_test_failures"](
            spark, write_tables(tmp_path, run_artifacts=[artifact])
        ).collect()
    ) == [
        (9, 1, "a", "failed", 'no "rpm",\nsorry', 2, 50.0),
        (9, 2, "b", "skipped", " ", 2, 50.0),
    ]
