"""Test how jobs handle missing, empty, very small or incomplete input."""

import logging

import pytest

from tests.odd_tables import leaf, make_reading, split, make_tree_row
from tests.support import write_tables
from wearlens.catalog import jobs
from wearlens.errors import InputError
from wearlens.plans.modelling.training import train_failure_forest
from wearlens.plans.monitoring.quality import fairness_audit, fairness_verdict
from wearlens.plans.readings.features import prepare_features
from wearlens.plans.readings.sampling import stratified_split
from wearlens.sources.tables import SCHEMAS, read_table

TREE = make_tree_row(1, 1, split("rpm", 1400.0, leaf(1.0, 3.0), leaf(3.0, 1.0)))
EMPTY_INPUT_ROW_COUNTS = {
    "dataset_summary": 1,
    "missing_value_profile": 11,
    "forest_feature_importance": 10,
    "export_tree_nodes": 3,
    "decision_rules": 2,
    "tree_node_traffic": 3,
    "publish_model_versions": 1,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(SCHEMAS, []) | {"forest_trees": [TREE]},
    )


@pytest.mark.parametrize(
    "name", ["drift_report", "lime_case_explanations", "shap_case_explanations"]
)
def test_empty_test_split_returns_no_rows(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        sensor_readings=[make_reading(1), make_reading(2)],
        forest_trees=[TREE],
    )
    assert jobs()[name](spark, data_dir).collect() == []


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="sensor_readings not found"):
        prepare_features(spark, str(tmp_path))


def test_missing_columns(spark, odd_dir, tmp_path):
    readings = read_table(spark, odd_dir, "sensor_readings").drop(
        "machine_type", "rpm", "rnf"
    )
    readings.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    with pytest.raises(InputError, match="machine_type, rpm, rnf"):
        prepare_features(spark, str(tmp_path))
    for job in (fairness_audit, fairness_verdict):
        result = job(spark, str(tmp_path))
        assert result.collect() == []
        assert result.dtypes == job(spark, odd_dir).dtypes


def test_imputation_and_warnings_on_small_input(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "wearlens")
    types = ["M", "M", "H", "H", "X"]
    torques = [1.0, 2.0, 3.0, 10.0, None]
    readings = [
        make_reading(n, machine_type=types[n], torque_nm=torques[n], air_temp_k=None)
        for n in range(5)
    ]
    imputed = (
        prepare_features(spark, write_tables(tmp_path, sensor_readings=readings))
        .filter("reading_id = 4")
        .first()
    )
    assert (imputed.type_code, imputed.torque_nm) == (1, 2.5)
    assert imputed.air_temp_k == imputed.temp_diff == imputed.osf_risk == 0
    for message in (
        "results are unstable",
        "Fewer than two classes",
        "Filled 1 values of torque_nm with 2.5",
    ):
        assert message in caplog.text


def test_split_checks_row_and_class_counts(spark, tmp_path, caplog):
    small_data_dir = write_tables(
        tmp_path / "few",
        sensor_readings=[make_reading(n, machine_failure=n % 2) for n in range(11)],
    )
    for job in (stratified_split, train_failure_forest):
        with pytest.raises(InputError, match="Only 9 training rows"):
            job(spark, small_data_dir)

    single_failure_readings = [
        make_reading(n, machine_failure=int(n == 0)) for n in range(15)
    ]
    assert (
        stratified_split(
            spark, write_tables(tmp_path, sensor_readings=single_failure_readings)
        ).count()
        == 15
    )
    assert "not stratified" in caplog.text
    assert "Only 3 test rows" in caplog.text
