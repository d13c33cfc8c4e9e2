"""Tests that jobs return the same results from precomputed features as from raw readings."""

import shutil

import pytest

from tests.support import assert_same_rows, collect_rows
from wearlens import cli
from wearlens.catalog import jobs
from wearlens.errors import InputError
from wearlens.operators.features import StoredFeatures
from wearlens.plans.inputs import feature_set, load_prepared_features
from wearlens.plans.modelling.training import train_interaction_forest
from wearlens.plans.readings.features import prepare_features
from wearlens.sources.outputs import read_output


@pytest.fixture(scope="module")
def features_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    prepare_features(spark, odd_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def without_readings(odd_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("forests")
    shutil.copytree(
        f"{odd_dir}/forest_trees.parquet", input_dir / "forest_trees.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def fresh(spark, odd_dir):
    return feature_set(spark, odd_dir)


def test_stored_features_preserve_split_and_fill_values(
    spark, fresh, features_dir, without_readings
):
    stored = load_prepared_features(spark, without_readings, features_dir)
    assert stored.fill_values == fresh.fill_values
    assert_same_rows(
        stored.split,
        collect_rows(fresh.split.select(*stored.split.columns)),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "name", ["drift_report", "lime_case_explanations", "shap_global_importance"]
)
def test_job_returns_same_rows_from_stored_features(
    spark, odd_dir, features_dir, without_readings, name
):
    job = jobs()[name]
    assert_same_rows(
        job(spark, without_readings, features_dir=features_dir),
        collect_rows(job(spark, odd_dir)),
    )


def test_cli_accepts_features_dir(
    spark, features_dir, without_readings, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command = [
        "job",
        "shap_case_explanations",
        without_readings,
        str(tmp_path),
        "--features",
    ]
    assert cli.main([*command, without_readings]) == 1
    assert (
        cli.main([*command, features_dir]) == 0
        and (tmp_path / "shap_meta.json").exists()
    )


def test_rejects_table_without_fill_values(spark, features_dir):
    features_df = read_output(spark, f"{features_dir}/features")
    with pytest.raises(InputError, match="fill values"):
        StoredFeatures(features_df.withColumn("rpm", features_df["rpm"] * 2))
