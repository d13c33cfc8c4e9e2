-- uses: served_predictions
WITH months AS (
    SELECT model_tag, month_start, count(*) AS predictions, avg(failure_prob) AS mean_prob,
           avg(predicted) AS alert_rate,
           lag(month_start) OVER (PARTITION BY model_tag ORDER BY month_start) AS previous_month
    FROM served_predictions
    GROUP BY model_tag, month_start
), both_sides AS (
    SELECT m.model_tag, m.month_start, p.failure_prob, p.month_start = m.month_start AS is_recent
    FROM months m
    JOIN served_predictions p ON p.model_tag = m.model_tag AND p.month_start IN (m.month_start, m.previous_month)
    WHERE m.previous_month IS NOT NULL
), gaps AS (
    SELECT *,
           count(*) FILTER (is_recent) OVER up_to / count(*) FILTER (is_recent) OVER whole
           - count(*) FILTER (NOT is_recent) OVER up_to / count(*) FILTER (NOT is_recent) OVER whole AS gap
    FROM both_sides
    WINDOW whole AS (PARTITION BY model_tag, month_start),
           up_to AS (PARTITION BY model_tag, month_start ORDER BY failure_prob)
), distances AS (
    SELECT model_tag, month_start, count(*) FILTER (NOT is_recent) AS n, count(*) FILTER (is_recent) AS m,
           max(abs(gap)) AS ks_statistic
    FROM gaps
    GROUP BY model_tag, month_start
), tests AS (
    SELECT *,
           ks_statistic * sqrt(n * m / (n + m)) AS scaled,
           CASE WHEN scaled < 0.2 THEN 1
                ELSE list_sum([2 * pow(-1, j - 1) * exp(-2 * pow(j * scaled, 2)) FOR j IN range(1, 101)])
           END AS p_value
    FROM distances
)
SELECT months.*, ks_statistic, p_value, p_value < 0.05 AS drift_detected
FROM months LEFT JOIN tests USING (model_tag, month_start)
