"""Test edge cases of the fairness verdict and its JSON report."""

from math import inf

import pytest

from wearlens import stages
from wearlens.functions.metrics import CONFUSION_CELLS
from wearlens.operators.fairness import confusion_by_type, summarize_fairness
from wearlens.sources.run_folder import RunFolder


def make_scored_readings(spark, **counts):
    """Build scored readings with the given (tp, fp, fn, tn) counts for each machine type."""
    rows = [
        (machine_type, *cell)
        for machine_type, cell_counts in counts.items()
        for cell, count in zip(CONFUSION_CELLS.values(), cell_counts)
        for _ in range(count)
    ]
    return spark.createDataFrame(
        rows, "machine_type string, machine_failure int, predicted int"
    )


def run_fairness_audit(spark, output_dir, **counts):
    run = RunFolder(spark, str(output_dir))
    return stages.audit_fairness(
        make_scored_readings(spark, **counts), run
    ).verdict.first(), run.read_json("fairness_report.json")


def test_types_with_similar_rates_are_not_flagged(spark, tmp_path):
    verdict, report = run_fairness_audit(
        spark, tmp_path, L=(19, 2, 1, 78), H=(24, 2, 1, 73)
    )
    assert (verdict.bias_detected, verdict.fnr_disparity, verdict.worst_type) == (
        False,
        False,
        "L",
    )
    assert list(report["by_type"]) == ["L", "H"]
    assert report["by_type"]["H"]["recall"] == pytest.approx(0.96)
    assert report["timestamp"].endswith("+00:00")
    assert "fnr_analysis" not in report


def test_reports_fnr_disparity_and_logs_low_type_h_failure_count(
    spark, tmp_path, caplog
):
    verdict, report = run_fairness_audit(
        spark, tmp_path, L=(20, 0, 0, 80), M=(2, 0, 2, 96), H=(1, 0, 1, 98)
    )
    assert (
        verdict.fnr_ratio,
        verdict.worst_type,
        verdict.h_failures,
        verdict.l_failures,
    ) == (inf, "H", 2, 20)
    assert report["fnr_analysis"]["fnr_by_type"] == {"L": 0, "M": 0.5, "H": 0.5}
    assert "2 against 20 of type L" in caplog.text


def test_single_valid_type_has_no_disparity(spark, tmp_path):
    verdict, report = run_fairness_audit(
        spark, tmp_path, M=(5, 0, 5, 10), X=(0, 0, 0, 20)
    )
    assert (verdict.demographic_parity, verdict.min_fnr, verdict.worst_type) == (
        0,
        None,
        None,
    )
    assert (verdict.fnr_disparity, verdict.bias_detected, verdict.overall_accuracy) == (
        False,
        True,
        0.875,
    )
    assert report["by_type"]["M"]["actual_proportion"] == 0.5


@pytest.mark.parametrize("zero_fnr_is_bias", [True, False])
def test_zero_fnr_is_flagged_as_bias_unless_disabled(spark, zero_fnr_is_bias):
    counts = confusion_by_type(
        make_scored_readings(spark, L=(5, 0, 0, 95), H=(0, 0, 0, 100))
    )
    assert (
        summarize_fairness(counts, zero_fnr_is_bias=zero_fnr_is_bias)
        .first()
        .bias_detected
        is zero_fnr_is_bias
    )
