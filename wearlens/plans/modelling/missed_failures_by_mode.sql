-- uses: features_before_filling, score_readings
SELECT type_group,
       failure_mode,
       count(*) AS failures,
       count(*) FILTER (predicted = 0) AS missed,
       missed / failures AS miss_rate,
       avg(failure_prob) AS mean_failure_prob,
       failures < 50 AS scarce
FROM (
    SELECT type_group, predicted, failure_prob,
           unnest(['twf', 'hdf', 'pwf', 'osf', 'rnf', 'none', 'any']) AS failure_mode,
           unnest([twf, hdf, pwf, osf, rnf, CASE WHEN 1 IN (twf, hdf, pwf, osf, rnf) THEN 0 ELSE 1 END, 1]) AS applies
    FROM features_before_filling JOIN score_readings USING (reading_id)
    WHERE machine_failure = 1
)
WHERE applies = 1
GROUP BY type_group, failure_mode
