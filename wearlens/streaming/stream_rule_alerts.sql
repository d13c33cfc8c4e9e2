-- uses: failure_rule_flags
SELECT plant_id,
       ts::DATE AS reading_day,
       count(*) AS readings,
       count(*) FILTER (hdf_rule) AS hdf_alerts,
       count(*) FILTER (pwf_rule) AS pwf_alerts,
       count(*) FILTER (osf_rule) AS osf_alerts,
       count(*) FILTER (any_rule) AS any_alerts,
       count(DISTINCT machine_id) FILTER (any_rule) AS machines_alerted
FROM (SELECT DISTINCT * FROM failure_rule_flags)
JOIN (SELECT DISTINCT reading_id, plant_id, ts FROM sensor_readings) USING (reading_id)
WHERE ts IS NOT NULL
GROUP BY plant_id, reading_day
