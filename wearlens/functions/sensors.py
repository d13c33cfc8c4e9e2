"""Row-level model features and physics-based failure rules for a machine work cycle.

These transformations need no shuffle, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from wearlens import domain
from wearlens.domain import FEATURES, LABEL, MACHINE_TYPES, OVERSTRAIN_LIMITS, SENSORS
from wearlens.functions.columns import finite_or_null, lookup

# Maps each optional type H interaction feature to its source feature.
TYPE_H_SOURCES = {
    "type_h_torque": "torque_nm",
    "type_h_power": "power_w",
    "type_h_wear_torque": "tool_wear_torque",
    "type_h_rpm": "rpm",
    "type_h_temp_diff": "temp_diff",
}
TYPE_H_FEATURES = ("type_h", *TYPE_H_SOURCES)

# Maps each failure rule to the label column for the same event.
RULE_LABELS = {"hdf": "hdf", "pwf": "pwf", "osf": "osf", "any": LABEL}
RULE_FLAGS = tuple(f"{rule}_rule" for rule in RULE_LABELS)


def type_code() -> Column:
    """Encode machine types L, M and H (exact match) as 0, 1 and 2, and anything else as null."""
    return lookup(
        "machine_type", {name: code for code, name in enumerate(MACHINE_TYPES)}
    )


def has_known_type() -> Column:
    return col("machine_type").isin(*MACHINE_TYPES)


def type_group() -> Column:
    """Return the machine type if it is exactly L, M or H, otherwise 'other'."""
    return (
        when(has_known_type(), col("machine_type"))
        .otherwise("other")
        .alias("type_group")
    )


def explode_type_groups() -> Column:
    """Explode each row into one row for its type group and one for 'all'."""
    return explode(array(type_group(), lit("all"))).alias("type_group")


def is_labelled(label_col: str = LABEL) -> Column:
    return expr(f"{label_col} IN (0, 1)")


def missing_feature_count() -> Column:
    return expr(" + ".join(f"int({name} IS NULL)" for name in FEATURES))


def with_features(readings_df: DataFrame) -> DataFrame:
    """Add the ten model features without imputation. A feature is null if a sensor input is null or non-finite.

    The exception is ``osf_risk``, the ratio of strain to the machine type's limit, which is 0 when unknown.
    """
    strain = expr("tool_wear_min * torque_nm")
    return readings_df.withColumns(
        {name: finite_or_null(name) for name in SENSORS}
    ).withColumns(
        {
            "type_code": type_code(),
            "temp_diff": expr("process_temp_k - air_temp_k"),
            "power_w": expr("torque_nm * rpm * 2 * pi() / 60"),
            "tool_wear_torque": strain,
            "osf_risk": coalesce(
                strain / lookup("machine_type", OVERSTRAIN_LIMITS), lit(0.0)
            ),
        }
    )


def with_type_h_features(imputed_df: DataFrame) -> DataFrame:
    """Add the type H indicator and interaction features, which are 0 for all other machine types."""
    interactions = {
        name: expr(f"if(type_h = 1, {source}, 0D)")
        for name, source in TYPE_H_SOURCES.items()
    }
    return imputed_df.withColumn(
        "type_h", expr("int(machine_type <=> 'H')")
    ).withColumns(interactions)


def with_model_inputs(imputed_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the optional type H features if the model's feature list includes any of them."""
    return (
        with_type_h_features(imputed_df)
        if set(features) & set(TYPE_H_FEATURES)
        else imputed_df
    )


def with_rule_flags(readings_df: DataFrame) -> DataFrame:
    """Add a flag for each failure rule (null if an input is unknown) and the combined ``any_rule`` flag."""
    temp_diff, rpm = col("temp_diff"), col("rpm")
    insufficient_cooling = (temp_diff < domain.MIN_TEMP_DIFF_K) & (
        rpm < domain.MIN_COOLING_RPM
    )
    flags = {
        "hdf_rule": when(temp_diff.isNotNull() & rpm.isNotNull(), insufficient_cooling),
        "pwf_rule": ~col("power_w").between(domain.MIN_POWER_W, domain.MAX_POWER_W),
        "osf_rule": col("tool_wear_torque") > lookup("machine_type", OVERSTRAIN_LIMITS),
    }
    return (
        with_features(readings_df)
        .withColumns(flags)
        .withColumn("any_rule", expr("(hdf_rule OR pwf_rule OR osf_rule) IS TRUE"))
    )
