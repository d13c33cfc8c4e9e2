"""Check SHAP values against full coalition enumeration, and LIME against a fit on many independent samples."""

from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import leaf, make_reading, split, make_tree_row
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from wearlens.domain import FEATURES
from wearlens.models import shapley
from wearlens.plans.modelling import explanations
from wearlens.sources.run_folder import RunFolder


def index_by_reading_id(rows):
    return {row["reading_id"]: row for row in rows}


def all_contributions(spark, data_dir):
    """Return SHAP values by reading ID and feature. The first test in this module verifies them."""
    contributions = defaultdict(dict)
    for row in (
        explanations.shap_values_all_readings(spark, data_dir).toArrow().to_pylist()
    ):
        contributions[row["reading_id"]][row["feature"]] = row["shap_value"]
    return contributions


def expected_scores(data_dir, readings):
    scores = brute_force.expected_forest_value(
        brute_force.load_current_trees(data_dir),
        brute_force.to_feature_arrays(readings.values()),
    )
    return dict(zip(readings, scores.tolist()))


def first_test_readings(data_dir):
    test_rows = [
        row
        for row in run_reference_sql("stratified_split", data_dir)
        if row["split_name"] == "test"
    ]
    labels = {"failure": 1, "non_failure": 0}
    return {
        name: min(
            row["reading_id"]
            for row in test_rows
            if row["machine_failure"] == labels[name]
        )
        for name in labels
    }


def expected_importances(contributions):
    mean_abs_shap = {
        name: fmean(abs(values[name]) for values in contributions) for name in FEATURES
    }
    total = sum(mean_abs_shap.values())
    return [
        {
            "feature": name,
            "mean_abs_shap": mean_abs_shap[name],
            "importance": mean_abs_shap[name] / total,
            "rank_no": rank,
        }
        for rank, name in enumerate(
            sorted(FEATURES, key=lambda name: (-mean_abs_shap[name], name)), 1
        )
    ]


def test_shap_values_are_exact_and_sum_to_score(spark, data_dir):
    trees = brute_force.load_current_trees(data_dir)
    readings = index_by_reading_id(run_reference_sql("prepare_features", data_dir))
    result = explanations.shap_values_all_readings(spark, data_dir)
    sample_ids = sorted(readings)[:: len(readings) // 12]
    expected = []
    for reading_id in sample_ids:
        base, values = brute_force.shapley_values(trees, readings[reading_id])
        for name, value in values.items():
            row = {
                "reading_id": reading_id,
                "feature": name,
                "feature_value": readings[reading_id][name],
            }
            expected.append(row | {"shap_value": value, "base_value": base})
    assert_same_rows(result.filter(result.reading_id.isin(sample_ids)), expected)

    # Large batches use a different code path from the small sample above.
    contributions = all_contributions(spark, data_dir)
    assert [
        contributions[row["reading_id"]][row["feature"]] for row in expected
    ] == pytest.approx([row["shap_value"] for row in expected], abs=1e-12)
    sums = {
        reading_id: base + sum(values.values())
        for reading_id, values in contributions.items()
    }
    assert sums == pytest.approx(expected_scores(data_dir, readings), abs=1e-12)


def test_shap_cases_explain_true_class_and_share_file_with_global_importance(
    spark, data_dir, tmp_path
):
    trees = brute_force.load_current_trees(data_dir)
    readings = index_by_reading_id(run_reference_sql("prepare_features", data_dir))
    expected = []
    for sample_type, reading_id in first_test_readings(data_dir).items():
        base, values = brute_force.shapley_values(trees, readings[reading_id])
        sign, class_base = (1, base) if sample_type == "failure" else (-1, 1 - base)
        case = {
            "reading_id": reading_id,
            "sample_type": sample_type,
            "base_value": class_base,
        }
        case["failure_prob"] = base + sum(values.values())
        expected += [
            case
            | {
                "feature": name,
                "feature_value": readings[reading_id][name],
                "shap_value": sign * value,
            }
            for name, value in values.items()
        ]
    assert_same_rows(
        explanations.shap_case_explanations(spark, data_dir, str(tmp_path)), expected
    )

    explanations.shap_global_importance(spark, data_dir, str(tmp_path))
    metadata = RunFolder(spark, str(tmp_path)).read_json("shap_meta.json")
    assert [case["sample_type"] for case in metadata["explanations"]] == [
        "failure",
        "non_failure",
    ]
    assert (
        set(metadata["global_importance"])
        == set(metadata["feature_names"])
        >= {"Type (L/M/H)"}
    )
    assert sum(metadata["global_importance"].values()) == pytest.approx(1)


def test_shap_global_importance_and_summary_points(spark, data_dir):
    contributions = all_contributions(spark, data_dir)
    sample = run_reference_sql("explanation_sample", data_dir)
    ranking = expected_importances([contributions[row["reading_id"]] for row in sample])
    assert_same_rows(explanations.shap_global_importance(spark, data_dir), ranking)

    points = []
    for name, rank_no in ((entry["feature"], entry["rank_no"]) for entry in ranking):
        low, high = min(row[name] for row in sample), max(row[name] for row in sample)
        points += [
            {
                "reading_id": row["reading_id"],
                "feature": name,
                "feature_value": row[name],
                "scaled_value": (row[name] - low) / (high - low) if high > low else 0.5,
                "shap_value": contributions[row["reading_id"]][name],
                "rank_no": rank_no,
            }
            for row in sample
        ]
    assert_same_rows(explanations.shap_summary_points(spark, data_dir), points)


def test_shap_feature_statistics(spark, data_dir):
    contributions = all_contributions(spark, data_dir)
    groups = defaultdict(list)
    for row in run_reference_sql("features_before_filling", data_dir):
        for group in (row["type_group"], "all"):
            groups[group].append(contributions[row["reading_id"]])
    expected = []
    for group, shap_rows in groups.items():
        for entry in expected_importances(shap_rows):
            values = [shap_row[entry["feature"]] for shap_row in shap_rows]
            stats = {
                "readings": len(values),
                "mean_shap": fmean(values),
                "std_shap": pstdev(values),
            }
            expected.append(entry | stats | {"type_group": group})
    assert_same_rows(explanations.shap_feature_statistics(spark, data_dir), expected)


def test_approx_shap_importance_grows_sample_to_meet_error_bound(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    contributions = all_contributions(spark, data_dir)
    exact = {
        entry["feature"]: entry["importance"]
        for entry in expected_importances(contributions.values())
    }
    monkeypatch.setattr(shapley, "PILOT_READINGS", 200)
    estimate = collect_rows(explanations.approx_shap_importance(spark, data_dir))
    assert {row["feature"]: row["importance"] for row in estimate} == pytest.approx(
        exact, abs=0.01
    )
    assert 400 < estimate[0]["readings_explained"] < len(contributions)
    assert (
        collect_rows(explanations.approx_shap_importance(spark, data_dir)) == estimate
    )


def test_alert_reasons(spark, data_dir):
    contributions = all_contributions(spark, data_dir)
    readings = index_by_reading_id(run_reference_sql("prepare_features", data_dir))
    unimputed = index_by_reading_id(
        run_reference_sql("features_before_filling", data_dir)
    )
    expected = [
        {
            "reading_id": reading_id,
            "rank_no": rank_no,
            "machine_id": unimputed[reading_id]["machine_id"],
            "failure_prob": score,
            "feature": name,
            "feature_value": readings[reading_id][name],
            "shap_value": contributions[reading_id][name],
            "was_filled": unimputed[reading_id][name] is None,
        }
        for reading_id, score in expected_scores(data_dir, readings).items()
        if score > 0.5
        for rank_no, name in enumerate(
            sorted(
                FEATURES, key=lambda name: (-abs(contributions[reading_id][name]), name)
            )[:5],
            1,
        )
    ]
    assert expected
    assert_same_rows(explanations.alert_reasons(spark, data_dir), expected)


class ReferenceSurrogate:
    """LIME surrogate fitted on 100,000 independent samples to approximate the infinite-sample limit."""

    SIZE = 100_000

    def __init__(self, data_dir):
        rng = np.random.default_rng(1)
        bins = sorted(
            run_reference_sql("lime_feature_bins", data_dir),
            key=lambda row: row["bin_no"],
        )
        self.bins = {
            name: [row for row in bins if row["feature"] == name] for name in FEATURES
        }
        bin_probs = {
            name: [row["share"] for row in feature_bins]
            for name, feature_bins in self.bins.items()
        }
        self.drawn = {
            name: rng.choice(len(probs), self.SIZE, p=probs)
            for name, probs in bin_probs.items()
        }
        values = {name: np.full(self.SIZE, np.nan) for name in FEATURES}
        for row in bins:
            samples = values[row["feature"]]
            in_bin = self.drawn[row["feature"]] == row["bin_no"]
            low = row["lower_bound"] - 1e-9
            high = row["upper_bound"] + 1e-9
            while (
                resample_mask := in_bin & ~((low <= samples) & (samples <= high))
            ).any():
                samples[resample_mask] = rng.normal(
                    row["mean_value"], row["std_value"], resample_mask.sum()
                )
        self.scores = brute_force.expected_forest_value(
            brute_force.load_current_trees(data_dir), values
        )

    def terms(self, row):
        row_bins = {
            name: sum(b["upper_bound"] < row[name] for b in self.bins[name][:-1])
            for name in FEATURES
        }
        same_bin = np.column_stack(
            [self.drawn[name] == row_bins[name] for name in FEATURES]
        )
        sqrt_weights = np.sqrt(np.exp(-(~same_bin).sum(axis=1) / 11.25))
        coefficients = np.linalg.lstsq(
            np.column_stack([same_bin * sqrt_weights[:, None], sqrt_weights]),
            self.scores * sqrt_weights,
        )[0]
        return [
            {
                "reading_id": row["reading_id"],
                "feature": name,
                "bin_no": row_bins[name],
                "importance": coefficient,
            }
            for name, coefficient in zip(FEATURES, coefficients)
        ]


def test_lime_case_explanations(spark, data_dir, tmp_path):
    readings = index_by_reading_id(run_reference_sql("prepare_features", data_dir))
    reference = ReferenceSurrogate(data_dir)
    cases = first_test_readings(data_dir)
    result = explanations.lime_case_explanations(spark, data_dir, str(tmp_path))
    expected = [
        term | {"sample_type": sample_type}
        for sample_type, reading_id in cases.items()
        for term in reference.terms(readings[reading_id])
    ]
    assert_same_rows(result.drop("term", "failure_prob"), expected, tolerance=0.015)

    scores = expected_scores(data_dir, readings)
    for row in result.collect():
        assert row.feature in row.term and row.failure_prob == pytest.approx(
            scores[row.reading_id]
        )
    metadata = RunFolder(spark, str(tmp_path)).read_json("lime_meta.json")
    assert {
        case["sample_type"]: case["sample_index"] for case in metadata["explanations"]
    } == cases
    assert_same_rows(
        explanations.lime_case_explanations(spark, data_dir),
        collect_rows(result),
        tolerance=0,
    )


def test_lime_overridden_readings(spark, data_dir):
    readings = index_by_reading_id(run_reference_sql("prepare_features", data_dir))
    reference = ReferenceSurrogate(data_dir)
    entries = read_rows(data_dir, "oversight_log")
    logged_override_ids = {
        entry["reading_id"]
        for entry in entries
        if (entry["review_action"] or "").strip().upper() == "OVERRIDE"
    }
    result = explanations.lime_overridden_readings(spark, data_dir)
    rows = sorted(
        result.collect(),
        key=lambda row: (row.reading_id, -abs(row.importance), row.feature),
    )
    overridden = sorted(logged_override_ids & set(readings))
    assert [(row.reading_id, row.rank_no) for row in rows] == [
        (reading_id, n) for reading_id in overridden for n in range(1, 11)
    ]

    sample_df = result.filter(result.reading_id.isin(overridden[:30])).drop(
        "rank_no", "failure_prob"
    )
    assert_same_rows(
        sample_df,
        [
            term
            for reading_id in overridden[:30]
            for term in reference.terms(readings[reading_id])
        ],
        0.015,
    )


def test_shap_and_lime_identify_the_only_split_feature(spark, tmp_path):
    readings = [
        make_reading(
            n, torque_nm=float(n), rpm=1000 + n * 37 % 100, machine_failure=int(n > 150)
        )
        for n in range(201)
    ]
    tree = make_tree_row(
        1, 1, split("torque_nm", 150.0, leaf(3.0, 0.0), leaf(0.0, 1.0))
    )
    data_dir = write_tables(tmp_path, sensor_readings=readings, forest_trees=[tree])
    zeros = dict.fromkeys(FEATURES, 0)
    shap_df = explanations.shap_case_explanations(spark, data_dir).filter(
        "sample_type = 'failure'"
    )
    assert dict(shap_df.select("feature", "shap_value").collect()) == pytest.approx(
        zeros | {"torque_nm": 0.75}
    )
    lime_df = explanations.lime_case_explanations(spark, data_dir).filter(
        "sample_type = 'failure'"
    )
    coefficients = dict(lime_df.select("feature", "importance").collect())
    assert coefficients == pytest.approx(zeros | {"torque_nm": 1}, abs=0.01)
    points = explanations.shap_summary_points(spark, data_dir).filter(
        "feature = 'air_temp_k'"
    )
    assert {row.scaled_value for row in points.collect()} == {0.5}
