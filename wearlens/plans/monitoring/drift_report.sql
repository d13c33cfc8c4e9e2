-- uses: filled_values, stratified_split
WITH shares AS (
    SELECT feature, value, split_name,
           count(*) FILTER (split_name = 'train') OVER up_to
               / count(*) FILTER (split_name = 'train') OVER whole AS of_train,
           count(*) FILTER (split_name = 'test') OVER up_to
               / count(*) FILTER (split_name = 'test') OVER whole AS of_test
    FROM filled_values JOIN stratified_split USING (reading_id)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
), distances AS (
    SELECT feature,
           max(abs(of_train - of_test)) AS ks_statistic,
           count(*) FILTER (split_name = 'train') AS n,
           count(*) FILTER (split_name = 'test') AS m,
           avg(value) FILTER (split_name = 'train') AS train_mean,
           avg(value) FILTER (split_name = 'test') AS test_mean,
           stddev_pop(value) FILTER (split_name = 'train') AS train_std,
           stddev_pop(value) FILTER (split_name = 'test') AS test_std
    FROM shares
    GROUP BY feature
    HAVING n > 0 AND m > 0
), tests AS (
    SELECT *,
           ks_statistic * sqrt(n * m / (n + m)) AS scaled,
           CASE WHEN scaled < 0.2 THEN 1
                ELSE list_sum([2 * pow(-1, j - 1) * exp(-2 * pow(j * scaled, 2)) FOR j IN range(1, 101)])
           END AS p_value
    FROM distances
)
SELECT feature, p_value < 0.05 AS drift_detected, p_value, ks_statistic, train_mean, test_mean, train_std, test_std,
       NULL AS note
FROM tests
UNION ALL
SELECT DISTINCT 'machine_type', false, 1, NULL, NULL, NULL, NULL, NULL, 'non-numeric' FROM tests
