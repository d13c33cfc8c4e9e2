"""Exact per-feature SHAP values for a forest's predicted failure probability.

Uses the path-dependent TreeSHAP formulation of Lundberg et al. (2018): at a split on a feature outside the
coalition, a tree averages both children by their training weight. This decomposes into one small game per leaf
over the features on its path. Values are computed in a narrow transformation over Arrow batches, with no shuffle.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    count,
    expr,
    lit,
    stddev_pop,
    transform,
    try_divide,
    xxhash64,
)

from wearlens.domain import SEED
from wearlens.functions.columns import feature_rank, string_array_literal
from wearlens.models.forest import Forest, to_feature_matrix, to_arrow_list_array
from wearlens.runtime import checkpoint

# Bounds per-task memory regardless of the forest's shape.
_MAX_LEAVES_PER_GROUP = 32

# Initial sample size, and the number of standard errors that must fit within the error bound to stop sampling.
PILOT_READINGS = 10_000
ERROR_BOUND_Z_SCORE = 5


def _group_leaves_by_features(forest: Forest) -> list[tuple]:
    """Group leaves by the features on their paths, as ``(feature_indices, lower, upper, cover, leaf_values)``."""
    on_path = ~(np.isnan(forest.lower) & np.isnan(forest.upper))
    feature_masks, leaf_mask_ids = np.unique(on_path, axis=0, return_inverse=True)
    leaf_values = forest.failure_share / forest.tree_count
    leaf_groups = []
    for mask_id, feature_mask in enumerate(feature_masks):
        feature_indices = np.flatnonzero(feature_mask)
        leaves = np.flatnonzero(
            (leaf_mask_ids == mask_id) & (leaf_values > 0) & feature_mask.any()
        )
        for start in range(0, len(leaves), _MAX_LEAVES_PER_GROUP):
            batch = leaves[start : start + _MAX_LEAVES_PER_GROUP]
            path_arrays = (
                arr[batch, feature_indices[:, None], None]
                for arr in (forest.lower, forest.upper, forest.cover)
            )
            leaf_groups.append(
                (feature_indices, *path_arrays, leaf_values[batch, None])
            )
    return leaf_groups


def _compute_leaf_shap(
    in_range: np.ndarray, cover: np.ndarray, quadrature: np.ndarray
) -> np.ndarray:
    """Compute SHAP values for a leaf value of 1. Arrays are indexed by feature, leaf and reading.

    A feature in the coalition multiplies the leaf value by 1 if the reading is ``in_range`` and by 0 otherwise.
    Any other feature multiplies it by its ``cover``. Following Owen (1972), a Shapley value is the integral of
    a feature's marginal contribution as the inclusion probability of the others goes from 0 to 1. The integrand
    is a polynomial here, so Gauss-Legendre quadrature is exact.
    """
    delta = in_range - cover
    integral = np.zeros(delta.shape)
    for probability, weight in quadrature:
        factors = cover + probability * delta
        integral += weight * factors.prod(axis=0) / factors
    return delta * integral


def _compute_shap_matrix(leaf_groups: list[tuple], values: np.ndarray) -> np.ndarray:
    """Compute SHAP values in the same shape as ``values``: one row per feature and one column per reading."""
    points, weights = np.polynomial.legendre.leggauss((len(values) + 1) // 2)
    quadrature = np.column_stack([(points + 1) / 2, weights / 2])
    result = np.zeros(values.shape)
    for feature_indices, lower, upper, cover, leaf_values in leaf_groups:
        num_features = len(feature_indices)
        group_values = values[feature_indices, None]
        in_range = ~((group_values <= lower) | (group_values > upper))
        if values.shape[1] <= 2**num_features:
            result[feature_indices] += (
                leaf_values * _compute_leaf_shap(in_range, cover, quadrature)
            ).sum(axis=1)
            continue
        # There are fewer possible in-range bitmasks than readings, so precompute a lookup table.
        bits = (1 << np.arange(num_features)).astype(
            np.min_scalar_type(2**num_features - 1)
        )[:, None, None]
        shap_lookup = leaf_values * _compute_leaf_shap(
            (np.arange(2**num_features) & bits) > 0, cover, quadrature
        )
        bitmasks = np.bitwise_or.reduce(in_range.view(np.uint8) * bits)
        total = np.zeros((values.shape[1], num_features))
        for leaf_lookup, leaf_bitmasks in zip(
            shap_lookup.transpose(1, 2, 0).copy(), bitmasks
        ):
            total += leaf_lookup.take(leaf_bitmasks, axis=0)
        result[feature_indices] += total.T
    return result


def shap_array(df: DataFrame, forest: Forest) -> Column:
    """Return an array column of SHAP values in the forest's feature order. Features in ``df`` must be imputed."""
    leaf_groups_bc = df.sparkSession.sparkContext.broadcast(
        _group_leaves_by_features(forest)
    )

    def forest_shapley(*columns: pa.Array) -> pa.Array:
        return to_arrow_list_array(
            _compute_shap_matrix(leaf_groups_bc.value, to_feature_matrix(columns)).T
        )

    return arrow_udf(forest_shapley, "array<double>")(*forest.features)


def shap_values(
    imputed_df: DataFrame, forest: Forest, keep_cols: Sequence[str]
) -> DataFrame:
    """Return SHAP values in long format: ``keep_cols``, ``feature``, ``feature_value`` and ``shap_value``.

    A reading's SHAP values and ``forest.base_value`` sum to its failure probability.
    """
    stack_args = ", ".join(
        f"'{name}', double({name}), _shap[{i}]"
        for i, name in enumerate(forest.features)
    )
    return imputed_df.withColumn("_shap", shap_array(imputed_df, forest)).selectExpr(
        *keep_cols,
        f"stack({len(forest.features)}, {stack_args}) AS (feature, feature_value, shap_value)",
    )


def with_importance(feature_stats_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``importance`` (``mean_abs_shap`` normalized within each group) and ``rank_no``."""
    total = F.sum("mean_abs_shap").over(Window.partitionBy(*keys))
    return feature_stats_df.withColumn(
        "rank_no", feature_rank("mean_abs_shap", keys)
    ).select(
        *feature_stats_df.columns,
        coalesce(try_divide("mean_abs_shap", total), lit(0.0)).alias("importance"),
        "rank_no",
    )


def summarize_contributions(shap_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate SHAP values per group and feature: mean magnitude, mean, standard deviation, importance and rank."""
    stats_df = shap_df.groupBy(*keys, "feature").agg(
        count("*").alias("readings"),
        avg(F.abs("shap_value")).alias("mean_abs_shap"),
        avg("shap_value").alias("mean_shap"),
        stddev_pop("shap_value").alias("std_shap"),
    )
    return with_importance(stats_df, keys)


def estimate_importance(
    imputed_df: DataFrame, forest: Forest, readings: int, max_error: float
) -> DataFrame:
    """Estimate feature importances, growing the sample until they are within ``max_error`` of the exact values.

    ``readings`` is the total row count. Rows are sampled by a hash of their id and summed as decimals, so neither
    the sample nor the result depends on row order. Each importance's standard error is estimated from the sample.
    """
    uniform_hash = xxhash64("reading_id", lit(SEED)) / 2.0**64 + 0.5
    sample_size = PILOT_READINGS
    while True:
        fraction = min(sample_size / max(readings, 1), 1.0)
        stats_df = checkpoint(
            imputed_df.filter(uniform_hash <= fraction)
            .select(transform(shap_array(imputed_df, forest), F.abs).alias("sizes"))
            .withColumn("whole", expr("aggregate(sizes, 0D, (a, b) -> a + b)"))
            .selectExpr("whole", "posexplode(sizes) AS (place, part)")
            .groupBy(expr(f"{string_array_literal(forest.features)}[place] AS feature"))
            .agg(
                count("*").alias("readings_explained"),
                expr(
                    "double(sum(CAST(part AS decimal(20, 18)))) / count(*) AS mean_abs_shap"
                ),
                expr("""try_divide(sqrt(abs(
                    var_pop(part) * pow(avg(whole), 2) + var_pop(whole) * pow(avg(part), 2)
                    - 2 * covar_pop(part, whole) * avg(part) * avg(whole)) / count(*)),
                    pow(avg(whole), 2)) AS standard_error"""),
            )
        )
        max_std_error = stats_df.agg(F.max("standard_error")).first()[0]
        error_ratio = (
            math.inf
            if max_std_error is None
            else ERROR_BOUND_Z_SCORE * max_std_error / max_error
        )
        if fraction == 1 or error_ratio <= 1:
            return with_importance(stats_df)
        sample_size *= 1.2 * error_ratio**2
