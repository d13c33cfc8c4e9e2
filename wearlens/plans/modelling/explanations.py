"""Jobs that explain the current forest's predictions with Shapley values (SHAP) and local surrogates (LIME)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, dense_rank, desc, lit, try_divide

from wearlens import stages
from wearlens.domain import FEATURES
from wearlens.functions.sensors import TYPE_H_SOURCES, explode_type_groups
from wearlens.models import shapley, surrogate
from wearlens.models.scoring import score
from wearlens.operators.features import impute_features
from wearlens.operators.oversight import action_group
from wearlens.plans.inputs import (
    load_features_and_forest,
    load_prepared_features,
    load_prepared_inputs,
)
from wearlens.runtime import spread
from wearlens.sources.run_folder import RunFolder
from wearlens.sources.tables import read_table

REASONS_PER_ALERT = 5
MAX_IMPORTANCE_ERROR = 0.01


def shap_case_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
) -> DataFrame:
    """Explain the first failure and the first non-failure in the test set with exact Shapley values.

    ``base_value`` plus a case's ten contributions equals the predicted probability of that case's class.
    Writes the cases to ``shap_meta.json``.
    """
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    return stages.explain_cases_by_shapley(
        features, forest, RunFolder(spark, output_dir)
    )


def shap_global_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
) -> DataFrame:
    """Rank the features by mean absolute Shapley value on the explanation sample.

    Writes the importances, which sum to 1, to ``shap_meta.json``.
    """
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    return stages.rank_features_by_shapley(
        features, forest, RunFolder(spark, output_dir)
    )


def shap_values_all_readings(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Compute exact Shapley values for every reading. Positive values increase the failure probability."""
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    shap_df = shapley.shap_values(spread(features.filled), forest, ["reading_id"])
    return shap_df.withColumn("base_value", lit(forest.base_value))


def shap_feature_statistics(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Summarize the magnitude, sign and spread of each feature's Shapley values, by machine type and overall ('all')."""
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    shap_df = shapley.shap_values(spread(features.filled), forest, ["machine_type"])
    return shapley.summarize_contributions(
        shap_df.select("*", explode_type_groups()), ["type_group"]
    )


def approx_shap_importance(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Estimate the Shapley importances over all readings to within 0.01, using a sample."""
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    row_count = features.unfilled.count()
    importance_df = shapley.estimate_importance(
        features.filled, forest, row_count, MAX_IMPORTANCE_ERROR
    )
    return importance_df.select(
        "feature", "importance", "rank_no", "readings_explained"
    )


def shap_summary_points(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Return the summary plot points: each sampled Shapley value with its feature value min-max scaled to [0, 1]."""
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    shap_df = shapley.shap_values(
        stages.explanation_sample(features), forest, ["reading_id"]
    )
    # The sample yields at most 1,000 points, so standard window functions are sufficient.
    feature_window = Window.partitionBy("feature")
    low = F.min("feature_value").over(feature_window)
    high = F.max("feature_value").over(feature_window)
    scaled_df = shap_df.withColumns(
        {
            "scaled_value": coalesce(
                try_divide(col("feature_value") - low, high - low), lit(0.5)
            ),
            "strength": avg(F.abs("shap_value")).over(feature_window),
        }
    )
    rank_no = (
        dense_rank().over(Window.orderBy(desc("strength"), "feature")).alias("rank_no")
    )
    return scaled_df.select(
        "reading_id", "feature", "feature_value", "scaled_value", "shap_value", rank_no
    )


def alert_reasons(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the top five features by absolute Shapley value for each predicted failure, for human review.

    ``was_filled`` flags reasons based on an imputed value rather than a measurement.
    """
    features, forest = load_features_and_forest(
        spark, data_dir, "machine_id", model_dir=model_dir
    )
    flagged_df = features.unfilled.selectExpr(
        "*", *(f"{name} IS NULL AS {name}_filled" for name in FEATURES)
    )
    alerts_df = score(impute_features(flagged_df, features.fill_values), forest).filter(
        "predicted = 1"
    )
    imputed_flags = {name: f"{name}_filled" for name in FEATURES} | {"type_h": "false"}
    imputed_flags |= {
        name: f"type_h = 1 AND {source}_filled"
        for name, source in TYPE_H_SOURCES.items()
    }
    # Sort the reasons within each row to avoid a shuffle.
    reasons_sql = ", ".join(
        f"""named_struct('weakness', -abs(shap[{i}]), 'feature', '{name}', 'feature_value', double({name}),
                         'shap_value', shap[{i}], 'was_filled', {imputed_flags[name]})"""
        for i, name in enumerate(forest.features)
    )
    top_reasons_sql = f"posexplode(slice(sort_array(array({reasons_sql})), 1, {REASONS_PER_ALERT})) AS (place, reason)"
    return (
        alerts_df.withColumn("shap", shapley.shap_array(alerts_df, forest))
        .selectExpr("reading_id", "machine_id", "failure_prob", top_reasons_sql)
        .selectExpr(
            "reading_id",
            "place + 1 AS rank_no",
            "machine_id",
            "failure_prob",
            "reason.*",
        )
        .drop("weakness")
    )


def lime_feature_bins(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Compute each feature's quartile bins on the training set, with the statistics used for surrogate sampling."""
    return surrogate.feature_bins(
        load_prepared_features(spark, data_dir, features_dir).train
    )


def lime_case_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_dir: str | None = None,
) -> DataFrame:
    """Explain the first failure and the first non-failure in the test set with a local linear surrogate.

    ``importance`` is the contribution of the reading's feature bin to the failure probability.
    Writes ``lime_meta.json``.
    """
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    return stages.explain_cases_by_surrogate(
        features, forest, RunFolder(spark, output_dir)
    )


def lime_overridden_readings(
    spark: SparkSession, data_dir: str, *, features_dir: str | None = None
) -> DataFrame:
    """Explain every reading whose prediction a reviewer overrode, using a local linear surrogate."""
    features, forest = load_prepared_inputs(spark, data_dir, features_dir)
    overrides_df = read_table(spark, data_dir, "oversight_log").filter(
        action_group() == "OVERRIDE"
    )
    overridden_df = features.filled.join(
        overrides_df.select("reading_id").distinct(), "reading_id"
    )
    bins = surrogate.feature_bins(features.train).collect()
    return surrogate.surrogate_terms(
        overridden_df, forest, bins, ["reading_id"]
    ).select("reading_id", "feature", "bin_no", "importance", "rank_no", "failure_prob")
