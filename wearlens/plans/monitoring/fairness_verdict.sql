-- uses: audited_readings, fairness_audit
WITH overall AS (
    SELECT avg((predicted = machine_failure)::INT) AS overall_accuracy,
           coalesce(avg(machine_failure) FILTER (predicted = 1), 0) AS overall_precision,
           coalesce(avg(predicted) FILTER (machine_failure = 1), 0) AS overall_recall,
           coalesce(2 * overall_precision * overall_recall / nullif(overall_precision + overall_recall, 0), 0)
               AS overall_f1
    FROM audited_readings
), across_types AS (
    SELECT coalesce(max(predicted_failure_rate) - min(predicted_failure_rate), 0) AS demographic_parity,
           CASE WHEN demographic_parity < 0.05 THEN 'good' WHEN demographic_parity > 0.10 THEN 'significant'
                ELSE 'moderate' END AS parity_band,
           CASE WHEN count(*) > 1 THEN min(false_negative_rate) END AS min_fnr,
           CASE WHEN count(*) > 1 THEN max(false_negative_rate) END AS max_fnr,
           max_fnr - min_fnr AS fnr_difference,
           CASE WHEN min_fnr = 0 THEN 'infinity'::DOUBLE ELSE max_fnr / min_fnr END AS fnr_ratio,
           CASE WHEN count(*) > 1
                THEN first(machine_type ORDER BY false_negative_rate DESC, strpos('HML', machine_type))
           END AS worst_type,
           coalesce(max_fnr - min_fnr > 0.05 OR fnr_ratio > 2 OR max_fnr > 0.08, false) AS fnr_disparity,
           fnr_disparity OR coalesce(bool_or(type_biased), false) AS bias_detected,
           coalesce(max(tp + fn) FILTER (machine_type = 'H'), 0) AS h_failures,
           coalesce(max(tp + fn) FILTER (machine_type = 'L'), 0) AS l_failures
    FROM fairness_audit
)
SELECT * FROM overall POSITIONAL JOIN across_types WHERE overall_accuracy IS NOT NULL
