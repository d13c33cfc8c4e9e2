"""Model features, optional encodings and physical rule flags for every reading."""

from pyspark.sql import DataFrame, SparkSession

from wearlens import stages
from wearlens.functions.sensors import (
    RULE_FLAGS,
    TYPE_H_FEATURES,
    with_rule_flags,
    with_type_h_features,
)
from wearlens.operators.encoding import apply_type_codes, fit_type_codes
from wearlens.plans.inputs import feature_set
from wearlens.runtime import resolve_output_dir
from wearlens.sources.outputs import save_table
from wearlens.sources.run_folder import RunFolder
from wearlens.sources.tables import read_table


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ten model features from raw readings, one row per reading, and write the ``features`` table.

    Temperature difference, power, strain and overstrain risk are derived first. Missing values are then imputed
    with each feature's exact median or the most frequent machine type. Fails on missing or empty input and on
    missing columns. Jobs that accept ``features_dir`` can read from the output directory instead of the raw readings.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return stages.prepare(
        stages.build_validated_features(readings), RunFolder(spark, output_dir)
    )


def fitted_type_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode each row's machine type in sorted order and compute the resulting overstrain risk.

    The mapping is written to ``type_codes`` and can be applied to new readings with ``apply_type_codes``.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    type_codes = save_table(
        fit_type_codes(readings), f"{resolve_output_dir(spark, output_dir)}/type_codes"
    )
    return apply_type_codes(readings, type_codes).select(
        "reading_id", "machine_type", "fitted_code", "osf_threshold", "osf_risk"
    )


def type_h_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's six optional interaction features, which let a model learn effects specific to type H."""
    return with_type_h_features(feature_set(spark, data_dir).filled).select(
        "reading_id", *TYPE_H_FEATURES
    )


def failure_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every row that violates the physical limits for heat dissipation, power or overstrain.

    Flags use unimputed measurements only and are null when a required measurement is missing.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return with_rule_flags(readings).select("reading_id", "machine_id", *RULE_FLAGS)
