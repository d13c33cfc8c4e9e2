-- uses: measured_values
WITH recent AS (
    SELECT date_trunc('month', ts)::DATE AS month_start, feature, value
    FROM measured_values
    WHERE ts >= TIMESTAMP '2025-04-01'
), both_sides AS (
    SELECT *, true AS is_recent FROM recent
    UNION ALL
    SELECT month_start, feature, value, false
    FROM measured_values JOIN (SELECT DISTINCT month_start, feature FROM recent) USING (feature)
    WHERE ts < TIMESTAMP '2025-04-01'
), gaps AS (
    SELECT *,
           count(*) FILTER (is_recent) OVER up_to / count(*) FILTER (is_recent) OVER whole
           - count(*) FILTER (NOT is_recent) OVER up_to / count(*) FILTER (NOT is_recent) OVER whole AS gap
    FROM both_sides
    WINDOW whole AS (PARTITION BY month_start, feature), up_to AS (PARTITION BY month_start, feature ORDER BY value)
), distances AS (
    SELECT month_start, feature,
           count(*) FILTER (NOT is_recent) AS n,
           count(*) FILTER (is_recent) AS m,
           max(abs(gap)) AS ks_statistic,
           avg(value) FILTER (NOT is_recent) AS baseline_mean,
           avg(value) FILTER (is_recent) AS month_mean,
           stddev_pop(value) FILTER (NOT is_recent) AS baseline_std,
           stddev_pop(value) FILTER (is_recent) AS month_std
    FROM gaps
    GROUP BY month_start, feature
    HAVING n > 0
), tests AS (
    SELECT *,
           ks_statistic * sqrt(n * m / (n + m)) AS scaled,
           CASE WHEN scaled < 0.2 THEN 1
                ELSE list_sum([2 * pow(-1, j - 1) * exp(-2 * pow(j * scaled, 2)) FOR j IN range(1, 101)])
           END AS p_value
    FROM distances
)
SELECT month_start, feature, n AS baseline_count, m AS month_count, ks_statistic, p_value,
       p_value < 0.05 AS drift_detected, baseline_mean, month_mean, baseline_std, month_std
FROM tests
