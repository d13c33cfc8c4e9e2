"""Tests for physical plan properties that results on small tables would not reveal."""

import re

import pytest

from wearlens import stages
from wearlens.catalog import jobs
from wearlens.operators.ordered import running_sums
from wearlens.runtime import checkpoint


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job_name):
        jobs()[job_name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("classification_report")
    assert "ReadSchema: struct<reading_id:bigint,machine_failure:int>" in plan
    assert re.search(r"PushedFilters: .*In\(machine_failure", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(failure_prob", plan)


def test_classification_report_shuffles_each_input_table_once(plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_of("classification_report")
    )
    assert [
        re.findall(r"(\w+)#", columns)
        for columns in shuffle_inputs
        if "reading_id" in columns
    ] == [
        ["prediction_id", "reading_id", "model_tag", "predicted"],
        ["reading_id", "machine_failure"],
    ]


def test_artifact_filter_is_pushed_down_and_body_is_not_shuffled(plan_of):
    plan = plan_of("report_shap_terms")
    assert re.search(r"PushedFilters: .*file_name,shap_meta.json", plan)
    [shuffled_columns] = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "body" not in shuffled_columns


@pytest.mark.parametrize(
    "name", ["failure_rule_flags", "validate_sensor_files", "export_tree_nodes"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert steps(plan, "Exchange") == 0
    assert "Python" not in plan


def test_readings_are_scored_once_and_only_alerts_are_explained(plan_of):
    plan = plan_of("alert_reasons")
    assert (steps(plan, "ArrowEvalPython"), steps(plan, "Exchange")) == (2, 0)
    assert (
        plan.index("forest_score(")
        < plan.index(") Filter")
        < plan.index("forest_shapley(")
    )


@pytest.mark.parametrize("name", ["shap_global_importance", "shap_summary_points"])
def test_explanation_sample_uses_top_k_instead_of_global_sort(
    plan_of, monkeypatch, name
):
    def explain_then_checkpoint(df):
        df.explain("formatted")
        return checkpoint(df)

    monkeypatch.setattr(stages, "checkpoint", explain_then_checkpoint)
    all_plans = plan_of(name)
    assert steps(all_plans, "TakeOrderedAndProject") == 1
    assert "rangepartitioning" not in all_plans


def test_running_sums_shuffles_input_rows_once(spark, capsys):
    df = spark.range(500).selectExpr(
        "id % 2 AS key", "id", "1 AS amount", "string(id) AS payload"
    )
    running_sums(df, ["key"], ["id"], ["amount"]).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("payload" in columns for columns in shuffle_inputs) == 1
