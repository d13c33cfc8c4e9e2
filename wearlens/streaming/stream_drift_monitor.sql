-- uses: features_before_filling, measured_values
WITH recent AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, feature, value
    FROM measured_values
    WHERE ts >= TIMESTAMP '2025-04-01'
), both_sides AS (
    SELECT *, true AS is_recent FROM recent
    UNION ALL
    SELECT week_start, feature, value, false
    FROM measured_values JOIN (SELECT DISTINCT week_start, feature FROM recent) USING (feature)
    WHERE ts < TIMESTAMP '2025-04-01'
), gaps AS (
    SELECT *,
           count(*) FILTER (is_recent) OVER up_to / count(*) FILTER (is_recent) OVER whole
           - count(*) FILTER (NOT is_recent) OVER up_to / count(*) FILTER (NOT is_recent) OVER whole AS gap
    FROM both_sides
    WINDOW whole AS (PARTITION BY week_start, feature), up_to AS (PARTITION BY week_start, feature ORDER BY value)
), distances AS (
    SELECT week_start, feature, count(*) FILTER (NOT is_recent) AS n, count(*) FILTER (is_recent) AS m,
           max(abs(gap)) AS ks_statistic
    FROM gaps
    GROUP BY week_start, feature
    HAVING n > 0
), tests AS (
    SELECT *,
           ks_statistic * sqrt(n * m / (n + m)) AS scaled,
           CASE WHEN scaled < 0.2 THEN 1
                ELSE list_sum([2 * pow(-1, j - 1) * exp(-2 * pow(j * scaled, 2)) FOR j IN range(1, 101)])
           END AS p_value
    FROM distances
)
SELECT week_start,
       readings,
       count(*) AS monitored,
       coalesce(list(feature ORDER BY feature) FILTER (p_value < 0.05), []) AS drifted_features,
       max(ks_statistic) AS max_ks,
       100 * len(drifted_features) / monitored AS drift_pct,
       CASE WHEN drift_pct <= 10 THEN 'good' WHEN drift_pct <= 30 THEN 'warning' ELSE 'error' END AS light,
       drift_pct > 30 AS retrain
FROM tests
JOIN (
    SELECT date_trunc('week', ts)::DATE AS week_start, count(*) AS readings
    FROM features_before_filling
    WHERE ts >= TIMESTAMP '2025-04-01'
    GROUP BY week_start
) USING (week_start)
GROUP BY week_start, readings
