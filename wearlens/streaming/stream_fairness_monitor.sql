-- uses: labelled_predictions
SELECT model_tag,
       date_trunc('week', scored_at)::DATE AS week_start,
       machine_type,
       count(*) FILTER (machine_failure = 1 AND predicted = 1) AS tp,
       count(*) FILTER (machine_failure = 0 AND predicted = 1) AS fp,
       count(*) FILTER (machine_failure = 1 AND predicted = 0) AS fn,
       count(*) FILTER (machine_failure = 0 AND predicted = 0) AS tn,
       coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
       avg(predicted) AS predicted_failure_rate,
       false_negative_rate > 0.08 AS fnr_alert
FROM labelled_predictions
WHERE machine_type IN ('L', 'M', 'H')
GROUP BY model_tag, week_start, machine_type
