-- uses: features_before_filling
SELECT (SELECT count(*) FROM sensor_readings) AS raw_rows,
       count(*) AS readings,
       count(DISTINCT machine_id) AS machines,
       count(*) FILTER (machine_failure = 1) AS failures,
       count(*) FILTER (machine_failure = 0) AS non_failures,
       readings - failures - non_failures AS unlabelled,
       count(*) FILTER (type_group = 'L') AS type_l,
       count(*) FILTER (type_group = 'M') AS type_m,
       count(*) FILTER (type_group = 'H') AS type_h,
       count(*) FILTER (type_group = 'other') AS type_other,
       failures / nullif(failures + non_failures, 0) AS failure_rate,
       failures = 0 OR non_failures = 0 AS single_class,
       CASE WHEN readings < 20 THEN 'unstable' WHEN readings < 100 THEN 'small' ELSE 'adequate' END AS size_tier
FROM features_before_filling
