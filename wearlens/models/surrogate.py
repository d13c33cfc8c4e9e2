"""Local linear surrogate models for a forest, based on LIME (Ribeiro et al., 2016).

Features are discretized into quartile bins. A reading is explained by a weighted ridge regression of sampled
neighbours' scores on whether they share its bins. The sample does not depend on the reading, so one scored set
of neighbours is broadcast, and each task only fits the small regressions for its own readings.
"""

from collections.abc import Sequence
from itertools import count, islice
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, broadcast, expr

from wearlens.domain import FEATURES, SEED
from wearlens.functions.columns import double_literal, string_array_literal
from wearlens.functions.long_form import unpivot_features
from wearlens.models.forest import Forest, to_arrow_list_array
from wearlens.models.scoring import score, score_matrix
from wearlens.operators.quantiles import Histograms
from wearlens.runtime import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)
NUM_NEIGHBOURS = 5000
RIDGE_PENALTY = 1.0

# Width of the Gaussian kernel on the distance between bin patterns, before scaling by sqrt(number of features).
KERNEL_WIDTH = 0.75

_FIT_BATCH_SIZE = 32

BINS_SCHEMA = """feature string, bin_no int, lower_bound double, upper_bound double, readings bigint,
                 share double, mean_value double, std_value double"""


def _bin_sql(feature: str, cuts: Sequence[float]) -> str:
    """Build the SQL for a value's bin index: the number of cut points below it."""
    return " + ".join(f"int({feature} > {double_literal(cut)})" for cut in cuts)


def feature_bins(train_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Bin each feature at its distinct exact quartiles and return statistics for every bin, including empty ones."""
    quartiles = Histograms(train_df, features).quantiles(QUARTILES)
    if not quartiles:
        return create_local_dataframe(train_df.sparkSession, [], BINS_SCHEMA)
    cuts = {name: sorted(set(values)) for name, values in quartiles.items()}
    rows = [
        (feature_no, name, bin_no, lower, upper)
        for feature_no, (name, points) in enumerate(cuts.items())
        for bin_no, (lower, upper) in enumerate(zip([None, *points], [*points, None]))
    ]
    # At most four bins per feature, so this is small enough to broadcast.
    bins_df = create_local_dataframe(
        train_df.sparkSession,
        rows,
        "feature_no int, feature string, bin_no int, low double, high double",
    )
    bin_stats_df = (
        unpivot_features(train_df, [], list(cuts))
        .join(broadcast(bins_df), "feature_no")
        .filter("(low IS NULL OR low < value) AND (high IS NULL OR value <= high)")
        .groupBy("feature_no", "bin_no")
        .agg(
            *(
                expr(f"{name}(value) AS {name}")
                for name in ("count", "min", "max", "avg", "stddev_pop")
            )
        )
    )
    return bins_df.join(bin_stats_df, ["feature_no", "bin_no"], "left").selectExpr(
        "feature",
        "bin_no",
        "coalesce(low, min) AS lower_bound",
        "coalesce(high, max, low) AS upper_bound",
        "coalesce(count, 0) AS readings",
        "coalesce(count, 0) / sum(count) OVER (PARTITION BY feature) AS share",
        "coalesce(least(greatest(avg, min), max), 0D) AS mean_value",
        "coalesce(stddev_pop, 0D) AS std_value",
    )


def _sample_halton(size: int, dimensions: int) -> np.ndarray:
    """Sample scrambled Halton points: uniform and independent across dimensions, with low discrepancy."""
    rng = np.random.default_rng(SEED)
    primes = (n for n in count(2) if all(n % divisor for divisor in range(2, n)))
    samples = np.zeros((dimensions, size))
    for row, base in zip(samples, islice(primes, dimensions)):
        digits, step = np.arange(size), 1.0
        while digits.any():
            step /= base
            row += rng.permutation(base)[digits % base] * step
            digits //= base
        row += rng.random(size) * step
    return samples


def _truncated_normal_quantiles(bin_: Row, levels: np.ndarray) -> np.ndarray:
    """Return quantiles of the bin's normal distribution, truncated to the bin's bounds."""
    if not bin_.std_value > 0:
        return np.full(len(levels), bin_.mean_value)
    normal = NormalDist(bin_.mean_value, bin_.std_value)
    low = normal.cdf(bin_.lower_bound)
    high = normal.cdf(bin_.upper_bound)
    probabilities = np.clip(low + levels * (high - low), 1e-12, 1 - 1e-12)
    return np.clip(
        [normal.inv_cdf(p) for p in probabilities], bin_.lower_bound, bin_.upper_bound
    )


def _sample_neighbours(
    bins_by_feature: Sequence[Sequence[Row]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample bins by frequency, then values within them. Return bin indices and values, one row per feature."""
    samples = _sample_halton(size, len(bins_by_feature))
    bin_indices = np.zeros(samples.shape, np.int8)
    values = np.zeros(samples.shape)
    for i, bin_rows in enumerate(bins_by_feature):
        start = 0.0
        for bin_ in (bin_ for bin_ in bin_rows if bin_.share > 0):
            in_bin = (start <= samples[i]) & (samples[i] <= start + bin_.share)
            bin_indices[i, in_bin] = bin_.bin_no
            values[i, in_bin] = _truncated_normal_quantiles(
                bin_, (samples[i, in_bin] - start) / bin_.share
            )
            start += bin_.share
    return bin_indices, values


def _fit_ridge_coefficients(
    neighbour_bins: np.ndarray,
    neighbour_scores: np.ndarray,
    reading_bins: np.ndarray,
    reading_scores: np.ndarray,
) -> np.ndarray:
    """Fit a ridge regression per reading on the neighbours and the reading itself, with an unpenalized intercept.

    Neighbours that match the reading on the same features have identical predictors, so they are aggregated first.
    """
    num_features = len(neighbour_bins)
    bits = (1 << np.arange(num_features, dtype=np.int32))[:, None]
    design = np.vstack(
        [np.ones(2**num_features), np.arange(2**num_features) & bits > 0]
    )
    num_mismatches = num_features + 1 - design.sum(axis=0)
    weighted_design = design * np.exp(
        -num_mismatches / (2 * KERNEL_WIDTH**2 * num_features)
    )
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * num_features)
    match_bits = np.array(
        [(neighbour_bins == bin_no) * bits for bin_no in range(len(QUARTILES) + 1)]
    )
    outer_products = (weighted_design[:, None] * design).reshape(-1, 2**num_features)
    coefficients = np.zeros(reading_bins.shape)
    for start in range(0, len(coefficients), _FIT_BATCH_SIZE):
        batch = slice(start, start + _FIT_BATCH_SIZE)
        batch_size = len(coefficients[batch])
        bitmasks = sum(
            match_bits[bin_indices, i]
            for i, bin_indices in enumerate(reading_bins[batch].T)
        )
        flat_indices = (
            bitmasks + (np.arange(batch_size)[:, None] << num_features)
        ).ravel()
        counts = np.bincount(flat_indices, None, batch_size << num_features).reshape(
            batch_size, -1
        )
        score_sums = np.bincount(
            flat_indices,
            np.tile(neighbour_scores, batch_size),
            batch_size << num_features,
        ).reshape(batch_size, -1)
        counts[:, -1] += 1
        score_sums[:, -1] += reading_scores[batch]
        gram = (counts @ outer_products.T).reshape(batch_size, *penalty.shape)
        coefficients[batch] = np.linalg.solve(
            gram + penalty, (score_sums @ weighted_design.T)[..., None]
        )[:, 1:, 0]
    return coefficients


def _format_bin_labels(feature: str, cuts: Sequence[float]) -> list[str]:
    inner_labels = [
        f"{low:.2f} < {feature} <= {high:.2f}" for low, high in zip(cuts, cuts[1:])
    ]
    return [f"{feature} <= {cuts[0]:.2f}", *inner_labels, f"{feature} > {cuts[-1]:.2f}"]


def surrogate_terms(
    imputed_df: DataFrame, forest: Forest, bins: Sequence[Row], keep_cols: Sequence[str]
) -> DataFrame:
    """Explain each reading with a local surrogate, using the collected rows of ``feature_bins``.

    Returns long format: ``keep_cols``, ``failure_prob``, ``feature``, the reading's ``bin_no``, the bin label
    ``term``, ``importance`` and ``rank_no`` (by absolute importance, with ties broken by feature name). If ``bins``
    is empty, no neighbours can be sampled and the result is empty.
    """
    if not bins:
        placeholder_cols = (
            "0D failure_prob",
            "'' feature",
            "0 bin_no",
            "'' term",
            "0D importance",
            "0 rank_no",
        )
        return imputed_df.selectExpr(*keep_cols, *placeholder_cols).limit(0)
    features = forest.features
    bins_by_feature = [
        sorted(row for row in bins if row.feature == name) for name in features
    ]
    cuts = [[row.upper_bound for row in rows[:-1]] for rows in bins_by_feature]
    neighbour_bins, neighbour_values = _sample_neighbours(
        bins_by_feature, NUM_NEIGHBOURS - 1
    )
    neighbours_bc = imputed_df.sparkSession.sparkContext.broadcast(
        (neighbour_bins, score_matrix(forest, neighbour_values))
    )

    def fit_surrogates(reading_bins: pa.Array, reading_scores: pa.Array) -> pa.Array:
        bin_indices = reading_bins.flatten().to_numpy().reshape(-1, len(features))
        return to_arrow_list_array(
            _fit_ridge_coefficients(
                *neighbours_bc.value, bin_indices, reading_scores.to_numpy()
            )
        )

    terms_sql = ", ".join(
        f"""named_struct('weakness', -abs(_fit[{i}]), 'feature', '{name}', 'bin_no', _bins[{i}],
                         'term', {string_array_literal(_format_bin_labels(name, cuts[i]))}[_bins[{i}]], 'importance', _fit[{i}])"""
        for i, name in enumerate(features)
    )
    return (
        score(imputed_df, forest)
        .withColumn("_bins", expr(f"array({', '.join(map(_bin_sql, features, cuts))})"))
        .withColumn(
            "_fit", arrow_udf(fit_surrogates, "array<double>")("_bins", "failure_prob")
        )
        .selectExpr(
            *keep_cols,
            "failure_prob",
            f"posexplode(sort_array(array({terms_sql}))) AS (place, entry)",
        )
        .selectExpr(*keep_cols, "failure_prob", "entry.*", "place + 1 AS rank_no")
        .drop("weakness")
    )
