"""P-values of the two-sample Kolmogorov-Smirnov statistic."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, expr

MAX_EXACT_SAMPLE = 10_000

# For a scaled statistic of at least 0.2, further terms of the series are below double precision.
_SERIES_TERMS = 25

# Beyond this scaled statistic both the exact and the asymptotic p-value are below 1e-13.
_NEGLIGIBLE_TAIL = 4


def _scaled_statistic(statistic: str, n: str, m: str) -> str:
    return f"({statistic} * sqrt(double({n}) * {m} / ({n} + {m})))"


def limiting_p_value(statistic: str, n: str, m: str) -> Column:
    """Return the asymptotic p-value from the Kolmogorov distribution for sample sizes ``n`` and ``m``."""
    scaled = _scaled_statistic(statistic, n, m)
    series = f"""aggregate(sequence(1, {_SERIES_TERMS}), 0D,
                           (total, j) -> total + if(j % 2 = 1, 2, -2) * exp(-2 * pow(j * {scaled}, 2)))"""
    return expr(f"if({scaled} < 0.2D, 1D, least({series}, 1D))")


def _exact_p_value(statistic: float, n: int, m: int) -> float:
    """Return the fraction of interleavings of n and m values with at least this statistic (Hodges, 1958).

    Each interleaving is a lattice path. Paths that stay inside the band around the diagonal are counted one
    lattice row at a time, and the counts are rescaled to avoid floating-point overflow.
    """
    n, m = min(n, m), max(n, m)
    half_width = round(statistic * n * m)
    path_counts = np.zeros(m + 1)
    path_counts[0] = 1.0
    log_paths = 0.0
    for i in range(n + 1):
        band = path_counts[
            max((i * m - half_width) // n + 1, 0) : (i * m + half_width - 1) // n + 1
        ]
        np.add.accumulate(band, out=band)
        if band.size == 0 or band[-1] == 0:
            return 1.0
        if band[-1] > 1e50 or i == n:
            log_paths += math.log(band[-1])
            band /= band[-1]
    log_interleavings = math.lgamma(n + m + 1) - math.lgamma(n + 1) - math.lgamma(m + 1)
    return max(-math.expm1(log_paths - log_interleavings), 0.0)


def _exact_p_values(statistics: pa.Array, ns: pa.Array, ms: pa.Array) -> pa.Array:
    tests = list(zip(statistics.to_pylist(), ns.to_pylist(), ms.to_pylist()))
    p_values = {
        test: _exact_p_value(*test) for test in set(tests) if test[0] is not None
    }
    return pa.array([p_values.get(test) for test in tests], pa.float64())


def small_sample_p_value(statistic: str, n: str, m: str) -> Column:
    """Return the exact p-value, or the asymptotic one if a sample exceeds 10,000 values or the tail is negligible."""
    eligible_statistic = expr(
        f"CASE WHEN greatest({n}, {m}) <= {MAX_EXACT_SAMPLE} "
        f"AND {_scaled_statistic(statistic, n, m)} < {_NEGLIGIBLE_TAIL} THEN {statistic} END"
    )
    exact_p_value = arrow_udf(_exact_p_values, "double")(eligible_statistic, n, m)
    return coalesce(exact_p_value, limiting_p_value(statistic, n, m))
