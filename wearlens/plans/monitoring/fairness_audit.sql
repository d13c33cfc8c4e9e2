-- uses: audited_readings
SELECT machine_type,
       count(*) AS sample_size,
       count(*) FILTER (machine_failure = 1 AND predicted = 1) AS tp,
       count(*) FILTER (machine_failure = 0 AND predicted = 1) AS fp,
       count(*) FILTER (machine_failure = 1 AND predicted = 0) AS fn,
       count(*) FILTER (machine_failure = 0 AND predicted = 0) AS tn,
       (tp + tn) / sample_size AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       (tp + fn) / sample_size AS actual_failure_rate,
       (tp + fp) / sample_size AS predicted_failure_rate,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
       coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
       (CASE machine_type WHEN 'L' THEN 0.5 WHEN 'M' THEN 0.3 ELSE 0.2 END)::DOUBLE AS expected_proportion,
       count(*) / (SELECT count(*) FROM audited_readings) AS actual_proportion,
       abs(actual_failure_rate - predicted_failure_rate) AS bias_score,
       bias_score > 0.1 OR abs(false_positive_rate - false_negative_rate) > 0.15 AS type_biased
FROM audited_readings
WHERE machine_type IN ('L', 'M', 'H')
GROUP BY machine_type
