-- uses: labelled_predictions
WITH types AS (
    SELECT model_tag, month_start, machine_type,
           count(*) AS size,
           count(*) FILTER (machine_failure = 1 AND predicted = 1) AS tp,
           count(*) FILTER (machine_failure = 0 AND predicted = 1) AS fp,
           count(*) FILTER (machine_failure = 1 AND predicted = 0) AS fn,
           count(*) FILTER (machine_failure = 0 AND predicted = 0) AS tn,
           (tp + fp) / size AS predicted_failure_rate,
           coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
           abs((tp + fn) / size - predicted_failure_rate) > 0.1
               OR abs(coalesce(fp / nullif(fp + tn, 0), 0) - false_negative_rate) > 0.15 AS type_biased
    FROM labelled_predictions
    WHERE machine_type IN ('L', 'M', 'H')
    GROUP BY model_tag, month_start, machine_type
)
SELECT model_tag,
       month_start,
       sum(size)::BIGINT AS pairs,
       count(*) AS type_count,
       count(*) FILTER (type_biased) AS biased_types,
       coalesce(max(predicted_failure_rate) - min(predicted_failure_rate), 0) AS demographic_parity,
       CASE WHEN demographic_parity < 0.05 THEN 'good' WHEN demographic_parity > 0.10 THEN 'significant'
            ELSE 'moderate' END AS parity_band,
       CASE WHEN count(*) > 1 THEN min(false_negative_rate) END AS min_fnr,
       CASE WHEN count(*) > 1 THEN max(false_negative_rate) END AS max_fnr,
       CASE WHEN min_fnr = 0 THEN 'infinity'::DOUBLE ELSE max_fnr / min_fnr END AS fnr_ratio,
       CASE WHEN count(*) > 1
            THEN first(machine_type ORDER BY false_negative_rate DESC, strpos('HML', machine_type))
       END AS worst_type,
       coalesce(max_fnr - min_fnr > 0.05 OR fnr_ratio > 2 OR max_fnr > 0.08, false) AS fnr_disparity,
       fnr_disparity OR coalesce(bool_or(type_biased), false) AS bias_detected
FROM types
GROUP BY model_tag, month_start
