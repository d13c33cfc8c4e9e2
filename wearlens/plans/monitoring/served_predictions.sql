-- Each logged prediction with a valid probability, once.
-- Parquet statistics leave NaN out, so DuckDB would let it pass a plain range check.
SELECT DISTINCT *, (failure_prob > 0.5)::INT AS predicted, date_trunc('month', scored_at)::DATE AS month_start
FROM prediction_log
WHERE isfinite(failure_prob) AND failure_prob BETWEEN 0 AND 1
