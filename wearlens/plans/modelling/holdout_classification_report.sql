-- uses: score_readings, stratified_split
WITH classes AS (
    SELECT positive::VARCHAR AS report_row,
           coalesce(avg((machine_failure = positive)::INT) FILTER (predicted = positive), 0) AS precision_score,
           coalesce(avg((predicted = positive)::INT) FILTER (machine_failure = positive), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (machine_failure = positive) AS support,
           avg((predicted = machine_failure)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS positive FROM score_readings JOIN stratified_split USING (reading_id)
          WHERE split_name = 'test')
    GROUP BY positive
    HAVING bool_or(positive IN (predicted, machine_failure))
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT,
       max(accuracy)
FROM classes
HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT,
       max(accuracy)
FROM classes
HAVING count(*) > 0
