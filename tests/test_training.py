"""Tests that evaluate trained models on held-out readings."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import make_reading
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from wearlens.domain import FAILURE_MODES
from wearlens.models import forest
from wearlens.plans.inputs import feature_set
from wearlens.plans.modelling import scoring, training
from wearlens.plans.modelling.explanations import alert_reasons
from wearlens.plans.modelling.scoring import score_readings
from wearlens.sources.run_folder import RunFolder

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sides(sample_dir):
    """Return the train and test readings keyed by split name, with all columns and imputed features."""
    rows = {
        row["reading_id"]: row
        for row in run_reference_sql("features_before_filling", sample_dir)
    }
    imputed = {
        row["reading_id"]: row
        for row in run_reference_sql("prepare_features", sample_dir)
    }
    rows_by_split = defaultdict(list)
    for row in run_reference_sql("stratified_split", sample_dir):
        rows_by_split[row["split_name"]].append(
            rows[row["reading_id"]] | imputed[row["reading_id"]]
        )
    return rows_by_split


def assert_good_scores(rows, test_rows):
    assert sorted(row["reading_id"] for row in rows) == sorted(
        row["reading_id"] for row in test_rows
    )
    assert all(
        0 <= row["failure_prob"] <= 1
        and row["predicted"] == (row["failure_prob"] > 0.5)
        for row in rows
    )
    recall, precision, auc = brute_force.classification_metrics(rows)
    assert recall >= 0.6 and precision >= 0.6 and auc >= 0.9


def assert_valid_tree(nodes, max_depth):
    depths = {0: 0}
    for node_id, node in enumerate(nodes):
        assert (
            node["samples"] > 0
            and node["weight_ok"] >= 0
            and node["weight_failure"] >= 0
        )
        children = [node["left_child"], node["right_child"]]
        if node["feature"] is None:
            assert children == [None, None] and node["threshold"] is None
            continue
        depths |= dict.fromkeys(children, depths[node_id] + 1)
        for name in ("samples", "weight_ok", "weight_failure"):
            assert sum(nodes[child][name] for child in children) == pytest.approx(
                node[name]
            )
    assert len(depths) == len(nodes) and max(depths.values()) <= max_depth


def test_saved_forest_reproduces_scores_and_has_correct_metrics(
    spark, sample_dir, sides, tmp_path
):
    rows = collect_rows(training.train_failure_forest(spark, sample_dir, str(tmp_path)))
    assert_good_scores(rows, sides["test"])

    run = RunFolder(spark, str(tmp_path))
    trees = [tree.nodes for tree in run.models.load_current().collect()]
    assert len(trees) == 100
    for nodes in trees:
        assert_valid_tree(nodes, max_depth=10)
    expected_scores = brute_force.expected_forest_value(
        trees, brute_force.to_feature_arrays(sides["test"])
    )
    scores = {row["reading_id"]: row["failure_prob"] for row in rows}
    assert [scores[row["reading_id"]] for row in sides["test"]] == pytest.approx(
        expected_scores
    )
    rescored = dict(
        score_readings(spark, sample_dir, model_dir=run.folder)[
            "reading_id", "failure_prob"
        ].collect()
    )
    assert {reading_id: rescored[reading_id] for reading_id in scores} == scores

    metrics = run.read_json("model_metrics.json")
    assert metrics["accuracy"] == pytest.approx(
        np.mean([row["predicted"] == row["machine_failure"] for row in rows])
    )
    assert metrics["accuracy"] > 0.98
    assert (metrics["train_size"], metrics["test_size"]) == (
        len(sides["train"]),
        len(sides["test"]),
    )
    assert sum(metrics["feature_importance"].values()) == pytest.approx(1)
    assert "0 -> 1;" in (tmp_path / "model_decision_tree.dot").read_text()


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (training.train_type_weighted_forest, 10),
        (training.train_interaction_forest, 16),
    ],
)
def test_type_h_forest_variants_train_and_rescore_consistently(
    spark, sample_dir, sides, tmp_path, job, inputs
):
    rows = collect_rows(job(spark, sample_dir, str(tmp_path)))
    assert_good_scores(rows, sides["test"])
    metrics = RunFolder(spark, str(tmp_path)).read_json("model_metrics.json")
    assert len(metrics["feature_importance"]) == inputs
    assert set(metrics["false_negative_rate_by_type"]) >= {"L", "M", "H"}

    # Failures and rows with nulls have different medians from the full dataset, so only saved fill values will match.
    scores = {row["reading_id"]: row["failure_prob"] for row in rows}
    test_rows = [
        row
        for row in read_rows(sample_dir, "sensor_readings")
        if row["reading_id"] in scores
    ]
    subset_dir = write_tables(
        tmp_path,
        sensor_readings=[
            r for r in test_rows if r["machine_failure"] or not r["torque_nm"]
        ],
    )
    rescored = score_readings(spark, subset_dir, model_dir=str(tmp_path)).collect()
    assert rescored and all(
        row.failure_prob == scores[row.reading_id] for row in rescored
    )
    assert alert_reasons(spark, subset_dir, model_dir=str(tmp_path)).count() == 5 * sum(
        row.predicted for row in rescored
    )


def test_compares_all_versions_when_history_exceeds_broadcast_limit(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    node_counts = Counter()
    for tree in read_rows(data_dir, "forest_trees"):
        node_counts[tree["model_id"]] += len(tree["nodes"])
    monkeypatch.setattr(forest, "MAX_FOREST_NODES", max(node_counts.values()))
    monkeypatch.setattr(scoring, "FORESTS_PER_PASS", 1)
    assert len(node_counts) > 2
    expected = run_reference_sql("compare_model_versions", data_dir)
    assert_same_rows(scoring.compare_model_versions(spark, data_dir), expected)


@pytest.mark.parametrize("label", [0, 1])
def test_trains_on_single_class_of_identical_readings(spark, tmp_path, label):
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[make_reading(n, machine_failure=label) for n in range(15)],
    )
    assert [
        row.failure_prob
        for row in training.train_failure_forest(spark, data_dir).collect()
    ] == [label] * 3


def test_failure_mode_models_score_labelled_rows_and_meet_min_auc(
    spark, sample_dir, sides
):
    rows = collect_rows(training.train_failure_mode_models(spark, sample_dir))
    labels = [
        (row["reading_id"], mode, row[mode])
        for row in sides["test"]
        for mode in FAILURE_MODES
    ]
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(
        row for row in labels if row[2] in (0, 1)
    )
    for mode in ("hdf", "pwf", "osf"):
        mode_rows = [row for row in rows if row["failure_mode"] == mode]
        assert (
            brute_force.classification_metrics(mode_rows, "mode_label", "mode_prob")[2]
            >= 0.9
        )


def test_unseen_failure_mode_scores_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sensor_readings=[make_reading(n) for n in range(20)]
    )
    assert [
        row.mode_prob
        for row in training.train_failure_mode_models(spark, data_dir).collect()
    ] == [0] * 20


def test_finds_observed_failure_modes_in_single_scan(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, sensor_readings=[make_reading(n) for n in range(20)]
    )
    df_class, scans = type(spark.range(0)), []
    original_collect = df_class.collect
    features = feature_set(spark, data_dir, *FAILURE_MODES)
    assert features.train.count() == 16
    monkeypatch.setattr(training, "feature_set", lambda *_: features)
    monkeypatch.setattr(
        df_class, "collect", lambda df: scans.append(df) or original_collect(df)
    )
    training.train_failure_mode_models(spark, data_dir)
    assert len(scans) == 1
