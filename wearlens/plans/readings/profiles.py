"""Data profiling jobs that assess whether the sensor readings are suitable for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from wearlens.domain import (
    FAILURE_MODES,
    FEATURES,
    LABEL,
    MACHINE_TYPES,
    MIN_TEST_ROWS,
    MIN_TRAIN_ROWS,
)
from wearlens.functions.columns import double_literal
from wearlens.functions.labels import size_tier
from wearlens.functions.metrics import (
    TOTAL_COUNT_SQL,
    CONFUSION_CELLS,
    confusion_counts,
    count_where,
    rate_columns,
    safe_divide,
    sum_columns,
)
from wearlens.functions.sensors import (
    RULE_FLAGS,
    RULE_LABELS,
    type_group,
    explode_type_groups,
    with_rule_flags,
)
from wearlens.operators.split import holdout_size
from wearlens.plans.inputs import feature_set
from wearlens.sources.tables import deduplicate, read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and imputation value of each feature, plus an 'all' row totalling the ten features."""
    features = feature_set(spark, data_dir)
    fill_values = features.profile.fill_values
    stack_rows = [
        f"'{name}', readings, {name}, {double_literal(fill_values[name])}"
        for name in FEATURES
    ]
    stack_rows.append(
        f"'all', readings * {len(FEATURES)}, {' + '.join(FEATURES)}, NULL"
    )
    missing_pct = safe_divide("100 * missing_count", "cells").alias("missing_pct")
    return (
        features.unfilled.selectExpr(
            "count(*) AS readings",
            *(f"count_if({name} IS NULL) AS {name}" for name in FEATURES),
        )
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, cells, missing_count, fill_value)"
        )
        .select("feature", "cells", "missing_count", missing_pct, "fill_value")
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings in one row: size, class balance and machine type distribution."""
    count_conditions = {
        "failures": f"{LABEL} = 1",
        "non_failures": f"{LABEL} = 0",
        "unlabelled": f"({LABEL} IN (0, 1)) IS NOT TRUE",
        **{
            f"type_{name.lower()}": f"type_group = '{name}'"
            for name in (*MACHINE_TYPES, "other")
        },
    }
    return (
        read_table(spark, data_dir, "sensor_readings")
        .groupBy("reading_id", "machine_id", LABEL, type_group())
        .agg(count("*").alias("raw_rows"))
        .groupBy("machine_id")
        .agg(
            *sum_columns("raw_rows"),
            count("*").alias("readings"),
            *(
                count_where(condition, name)
                for name, condition in count_conditions.items()
            ),
        )
        .agg(
            *sum_columns("raw_rows", "readings"),
            count("*").alias("machines"),
            *sum_columns(*count_conditions),
        )
        .withColumns(
            {
                "failure_rate": expr("try_divide(failures, failures + non_failures)"),
                "single_class": expr("failures = 0 OR non_failures = 0"),
                "size_tier": size_tier(col("readings")),
            }
        )
    )


def failure_modes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the five recorded failure modes by machine type and across 'all' readings."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return (
        deduplicate(readings_df, "reading_id", "machine_type", *FAILURE_MODES)
        .groupBy("machine_type", *FAILURE_MODES)
        .count()
        .select("*", explode_type_groups())
        .unpivot(["type_group", "count"], list(FAILURE_MODES), "failure_mode", "label")
        .groupBy("type_group", "failure_mode")
        .agg(
            count_where("label IN (0, 1)", "inspected", "count"),
            count_where("label = 1", "cases", "count"),
        )
        .withColumn("case_rate", safe_divide("cases", "inspected"))
    )


def training_readiness_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the size, class and split checks on each machine to see if its data supports a per-machine model.

    ``verdict`` is 'refuse' if training would fail validation, 'warn' if it would emit a warning, otherwise 'ok'.
    """
    readings_df = deduplicate(
        read_table(spark, data_dir, "sensor_readings"),
        "reading_id",
        "machine_id",
        LABEL,
    )
    labelled = col("labelled")
    failures = col("failures")
    non_failures = labelled - failures
    cannot_stratify = (failures == 1) | (non_failures == 1)
    test_size = when(cannot_stratify, holdout_size(labelled)).otherwise(
        holdout_size(failures) + holdout_size(non_failures)
    )
    verdict_sql = f"""CASE WHEN train_size < {MIN_TRAIN_ROWS} THEN 'refuse'
        WHEN test_size < {MIN_TEST_ROWS} OR single_class OR size_tier != 'adequate' THEN 'warn' ELSE 'ok' END"""
    return (
        readings_df.groupBy("machine_id")
        .agg(
            expr(f"count_if({LABEL} IN (0, 1)) AS labelled"),
            expr(f"count_if({LABEL} = 1) AS failures"),
        )
        .withColumns(
            {
                "size_tier": size_tier(labelled),
                "single_class": (failures == 0) | (non_failures == 0),
                "split_kind": when(cannot_stratify, "plain").otherwise("stratified"),
                "train_size": labelled - test_size,
                "test_size": test_size,
            }
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each physical failure rule with its corresponding failure mode label, by machine type.

    A reading counts as ``undecided`` if a rule input or the label is missing.
    """
    flagged_df = with_rule_flags(read_table(spark, data_dir, "sensor_readings"))
    stack_args = ", ".join(
        f"'{rule}', int({rule}_rule), {label}" for rule, label in RULE_LABELS.items()
    )
    return (
        deduplicate(
            flagged_df, "reading_id", type_group(), *RULE_FLAGS, *RULE_LABELS.values()
        )
        .selectExpr(
            "type_group",
            f"stack({len(RULE_LABELS)}, {stack_args}) AS (rule_name, flag, label)",
        )
        .groupBy("rule_name", "type_group")
        .agg(*confusion_counts("label", "flag"), count("*").alias("readings"))
        .select(
            "rule_name",
            "type_group",
            *CONFUSION_CELLS,
            expr(f"readings - ({TOTAL_COUNT_SQL}) AS undecided"),
            *rate_columns("precision_score", "recall_score"),
        )
    )
