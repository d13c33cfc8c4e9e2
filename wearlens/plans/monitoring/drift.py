"""Jobs that detect feature and prediction drift with two-sample Kolmogorov-Smirnov (KS) tests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from wearlens import stages
from wearlens.domain import BASELINE_END, CONTINUOUS_FEATURES, FEATURES, SENSORS
from wearlens.functions.columns import period_start
from wearlens.functions.sensors import has_known_type
from wearlens.operators import drift
from wearlens.operators.evaluation import filter_valid_predictions
from wearlens.operators.features import build_unimputed_features
from wearlens.operators.quantiles import sketch_quantiles
from wearlens.plans.inputs import load_prepared_features
from wearlens.runtime import checkpoint, materialize
from wearlens.sources.run_folder import RunFolder
from wearlens.sources.tables import deduplicate, read_table


def _load_readings_with_recent_flag(
    spark: SparkSession, data_dir: str, baseline_end: date
) -> DataFrame:
    """Load readings with a non-null timestamp, flagging those on or after ``baseline_end`` as ``is_recent``."""
    readings = read_table(spark, data_dir, "sensor_readings").filter("ts IS NOT NULL")
    return readings.withColumn("is_recent", expr(f"date(ts) >= DATE '{baseline_end}'"))


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
) -> DataFrame:
    """Test each filled feature for a difference between train and test readings; write ``drift_report.csv``.

    The machine type is text and cannot be tested, which its row says in ``note``.
    """
    split = load_prepared_features(spark, data_dir, features_dir).split
    return stages.compare_train_and_test(
        split, RunFolder(spark, output_dir), (*FEATURES, "machine_type")
    )


def monthly_drift(
    spark: SparkSession, data_dir: str, *, baseline_end: date = BASELINE_END
) -> DataFrame:
    """Test each post-baseline month's unimputed features for drift against readings before ``baseline_end``."""
    first_month = f"DATE '{baseline_end.replace(day=1)}'"
    month_index = expr(
        f"if(is_recent, 12 * (year(ts) - {baseline_end.year}) + month(ts) - {baseline_end.month}, -1)"
    )
    readings = _load_readings_with_recent_flag(
        spark, data_dir, baseline_end
    ).withColumn("period", month_index)
    counts = materialize(
        drift.value_counts(
            build_unimputed_features(readings, "period"), ["period"], FEATURES
        )
    )
    drift_results = drift.detect_drift_against_baseline(
        counts.filter("period < 0"), counts.filter("period >= 0")
    )
    moments = checkpoint(drift.moments(counts, ["period"]))
    baseline_moments = moments.filter("period < 0").selectExpr(
        "feature", "mean baseline_mean", "std baseline_std"
    )
    return (
        drift_results.join(moments, ["period", "feature"])
        .join(baseline_moments, "feature")
        .selectExpr(
            f"add_months({first_month}, period) AS month_start",
            "feature",
            "baseline_count",
            "recent_count AS month_count",
            "ks_statistic",
            "p_value",
            "drift_detected",
            "baseline_mean",
            "mean AS month_mean",
            "baseline_std",
            "std AS month_std",
        )
    )


def drift_by_machine(
    spark: SparkSession, data_dir: str, *, baseline_end: date = BASELINE_END
) -> DataFrame:
    """Test each machine's five sensors for drift against its own baseline, with exact p-values for small samples."""
    readings = build_unimputed_features(
        _load_readings_with_recent_flag(spark, data_dir, baseline_end),
        "machine_id",
        "is_recent",
    )
    return drift.detect_drift(
        readings, "is_recent", SENSORS, ["machine_id"], exact_when_small=True
    )


def prediction_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect month-over-month drift in each serving model's predicted probabilities, without requiring labels."""
    valid_predictions = filter_valid_predictions(
        read_table(spark, data_dir, "prediction_log")
    )
    predictions = deduplicate(
        valid_predictions,
        "prediction_id",
        "model_tag",
        period_start("scored_at", "month"),
        "failure_prob",
        "predicted",
    )
    counts = materialize(
        predictions.groupBy(
            "model_tag", "month_start", "failure_prob", "predicted"
        ).count()
    )
    monthly_stats = counts.groupBy("model_tag", "month_start").agg(
        F.sum("count").alias("predictions"),
        expr("sum(failure_prob * count) / sum(count) AS mean_prob"),
        expr("sum(predicted * count) / sum(count) AS alert_rate"),
    )
    previous_month = lag("month_start").over(
        Window.partitionBy("model_tag").orderBy("month_start")
    )
    months = checkpoint(
        drift.detect_drift_against_previous_periods(
            monthly_stats.withColumn("previous_month", previous_month),
            ["model_tag"],
            "month_start",
        )
    )
    period_counts = counts.join(months, ["model_tag", "month_start"])
    drift_results = drift.drift_from_previous_periods(
        period_counts, ["failure_prob"], ["model_tag"], lookback=1, weight="count"
    )
    return months.join(drift_results, ["model_tag", "period_no"], "left").select(
        *monthly_stats.columns,
        "previous_month",
        "ks_statistic",
        "p_value",
        "drift_detected",
    )


def approx_drift_by_type(
    spark: SparkSession, data_dir: str, *, baseline_end: date = BASELINE_END
) -> DataFrame:
    """Estimate feature drift per machine type from sketches. The KS statistic is accurate to within 0.005."""
    readings = _load_readings_with_recent_flag(spark, data_dir, baseline_end).filter(
        has_known_type()
    )
    unimputed = build_unimputed_features(readings, "is_recent")
    return drift.approximate_ks_statistic(
        unimputed, "is_recent", FEATURES, ["machine_type"]
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-plant quartiles of the continuous features from sketches, with a rank error of 0.001."""
    unimputed = build_unimputed_features(
        read_table(spark, data_dir, "sensor_readings"), "plant_id"
    )
    return sketch_quantiles(
        unimputed, ["plant_id"], CONTINUOUS_FEATURES, [0.25, 0.5, 0.75]
    ).selectExpr(
        "plant_id",
        "feature",
        "value_count",
        "min_value",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(("q25", "q50", "q75"))),
        "max_value",
    )
