"""Tests for joining served predictions to labels: duplicates, nulls, hot keys and shuffle counts.

All rows are synthetic.
"""

import re
from collections import Counter
from math import nan

import pytest

from tests.support import write_tables
from wearlens.operators import evaluation
from wearlens.operators.evaluation import join_predictions_to_labels
from wearlens.sources.tables import read_table

PREDICTION_COLUMNS = ("prediction_id", "reading_id", "model_tag", "failure_prob")
READING_COLUMNS = ("reading_id", "machine_failure", "machine_type")

PREDICTIONS = [
    *[(1, 1, "a", 0.9), (2, 1, "a", 0.9), (None, 1, "a", 0.9), (3, 1, None, 0.9)] * 2,
    # These rows share an ID but have different values, so they are not duplicates.
    *[(4, 1, "b", 0.2), (4, 1, "b", 0.3), (4, 2, "b", 0.2)],
    *[(5, 2, "a", 0.0), (5, 2, "a", -0.0), (6, 2, "a", -0.0), (7, 2, "a", 0.0)],
    *[(8, 2, "a", nan), (9, 2, "a", None), (10, 2, "a", 1.5)],
    *[
        (11, 3, "a", 1.0),
        (12, 4, "a", 0.5),
        (13, 5, "a", 0.5),
        (14, 6, "a", 0.5),
        (15, None, "a", 0.5),
    ],
]
READINGS = [
    *[(1, 1, "L"), (2, 0, None)] * 3,
    (3, 0, "M"),
    (3, 1, "M"),
    (4, None, "H"),
    (5, 2, "H"),
    (None, 1, "L"),
]
EXPECTED_OUTCOMES = [
    (1, "a", 0.9, 3, 1, "L"),
    (1, None, 0.9, 1, 1, "L"),
    (1, "b", 0.2, 1, 1, "L"),
    (1, "b", 0.3, 1, 1, "L"),
    (2, "b", 0.2, 1, 0, None),
    (2, "a", 0.0, 3, 0, None),
    (3, "a", 1.0, 1, 0, "M"),
    (3, "a", 1.0, 1, 1, "M"),
]


def run_served_outcomes(spark, folder, predictions, readings):
    data_dir = write_tables(
        folder,
        prediction_log=[dict(zip(PREDICTION_COLUMNS, row)) for row in predictions],
        sensor_readings=[dict(zip(READING_COLUMNS, row)) for row in readings],
    )
    tables = (
        read_table(spark, data_dir, name)
        for name in ("prediction_log", "sensor_readings")
    )
    return join_predictions_to_labels(
        *tables, ["model_tag", "failure_prob"], ["machine_type"]
    )


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_each_table_is_shuffled_and_sorted_once(spark, tmp_path, no_broadcasts, capsys):
    run_served_outcomes(spark, tmp_path, PREDICTIONS, READINGS).explain("formatted")
    nodes = Counter(
        re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    )
    assert (
        nodes["Exchange"],
        nodes["Sort"],
        nodes["HashAggregate"],
        nodes["BroadcastExchange"],
    ) == (2, 2, 0, 0)


def test_removes_exact_duplicates_and_keeps_distinct_rows_with_nulls(
    spark, tmp_path, no_broadcasts
):
    assert Counter(
        run_served_outcomes(spark, tmp_path, PREDICTIONS, READINGS).collect()
    ) == Counter(EXPECTED_OUTCOMES)


@pytest.mark.parametrize("hot", [[1], [2, 3], [1, 2, 3, 4, 5, 6]])
def test_outcomes_are_independent_of_hot_key_selection(
    spark, tmp_path, monkeypatch, hot
):
    monkeypatch.setattr(evaluation, "_hot_readings", lambda *tables: hot)
    assert Counter(
        run_served_outcomes(spark, tmp_path, PREDICTIONS, READINGS).collect()
    ) == Counter(EXPECTED_OUTCOMES)


@pytest.mark.parametrize(
    "predictions, readings", [([], READINGS), (PREDICTIONS, []), ([], [])]
)
def test_empty_input_returns_no_outcomes(spark, tmp_path, predictions, readings):
    assert run_served_outcomes(spark, tmp_path, predictions, readings).collect() == []


def test_detects_hot_keys_in_either_table_and_ignores_null_keys(spark):
    predictions_df = spark.range(150_000).selectExpr(
        "id AS prediction_id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS reading_id",
        "0.9D AS failure_prob",
    )
    readings_df = spark.range(100_000).selectExpr(
        "if(id < 50000, id, 1) AS reading_id", "1 AS machine_failure"
    )
    assert sorted(evaluation._hot_readings(predictions_df, readings_df)) == [0, 1]
    counts_df = join_predictions_to_labels(
        predictions_df, readings_df, ["predicted"]
    ).select("reading_id", "count")
    assert sorted(counts_df.collect()) == [
        (0, 50_000),
        *((reading_id, 1) for reading_id in range(1, 50_000, 3)),
    ]
