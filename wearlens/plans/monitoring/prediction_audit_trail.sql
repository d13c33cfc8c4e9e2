-- uses: first_reviews
SELECT prediction_id,
       reading_id,
       model_tag,
       scored_at,
       CASE WHEN isfinite(failure_prob) AND failure_prob BETWEEN 0 AND 1
            THEN if(failure_prob > 0.5, 'FAILURE', 'NO_FAILURE') END AS model_prediction,
       machine_id,
       s.plant_id,
       machine_failure,
       run_id,
       entry_id,
       human_decision,
       (scored_at + INTERVAL 15 YEAR)::DATE AS retain_until
FROM first_reviews
LEFT JOIN sensor_readings s USING (reading_id)
LEFT JOIN training_runs t ON t.plant_id = s.plant_id AND t.started_at <= scored_at
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY started_at DESC, run_id DESC) = 1
