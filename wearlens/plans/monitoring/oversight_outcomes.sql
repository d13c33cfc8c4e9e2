WITH entries AS (
    SELECT DISTINCT entry_id,
           date_trunc('month', logged_at)::DATE AS month_start,
           upper(trim(review_action)) AS typed_action,
           CASE WHEN typed_action IN ('APPROVED', 'OVERRIDE') THEN typed_action ELSE 'OTHER' END AS action_group,
           upper(trim(model_prediction)) AS model,
           upper(trim(human_decision)) AS human,
           model IN ('FAILURE', 'NO_FAILURE') AND human IN ('FAILURE', 'NO_FAILURE') AS complete,
           CASE machine_failure WHEN 1 THEN 'FAILURE' WHEN 0 THEN 'NO_FAILURE' END AS truth
    FROM oversight_log LEFT JOIN sensor_readings USING (reading_id)
)
SELECT month_start,
       action_group,
       count(*) AS entries,
       count(*) FILTER (complete AND model != human) AS disagreements,
       count(truth) FILTER (complete) AS judged,
       count(*) FILTER (complete AND model = truth) AS model_right,
       count(*) FILTER (complete AND human = truth) AS human_right,
       count(*) FILTER (truth = 'FAILURE' AND model = 'FAILURE' AND human = 'NO_FAILURE') AS failures_waved_through
FROM entries
GROUP BY month_start, action_group
