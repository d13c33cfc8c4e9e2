-- uses: features_before_filling, forest_scores, score_readings
SELECT model_id,
       coalesce(own_group, 'all') AS type_group,
       count(*) FILTER (machine_failure = 1 AND predicted = 1) AS tp,
       count(*) FILTER (machine_failure = 0 AND predicted = 1) AS fp,
       count(*) FILTER (machine_failure = 1 AND predicted = 0) AS fn,
       count(*) FILTER (machine_failure = 0 AND predicted = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
       count(*) FILTER (predicted != by_current) AS changed,
       count(*) FILTER (machine_failure = 1 AND predicted = 1 AND by_current = 0) AS caught_only_here
FROM forest_scores
JOIN (SELECT reading_id, predicted AS by_current FROM score_readings) USING (reading_id)
JOIN (SELECT reading_id, type_group AS own_group, machine_failure FROM features_before_filling) USING (reading_id)
WHERE machine_failure IN (0, 1)
GROUP BY model_id, ROLLUP (own_group)
