WITH reviews AS (
    SELECT reading_id, entry_id, (upper(trim(human_decision)) = 'FAILURE')::INT AS verdict
    FROM oversight_log
    WHERE upper(trim(human_decision)) IN ('FAILURE', 'NO_FAILURE')
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY logged_at DESC, entry_id DESC) = 1
)
SELECT reading_id,
       CASE WHEN machine_failure IN (0, 1) THEN machine_failure ELSE verdict END AS final_label,
       CASE WHEN machine_failure IN (0, 1) THEN 'inspection' WHEN verdict IS NOT NULL THEN 'review' ELSE 'none' END
           AS label_source,
       entry_id,
       coalesce(machine_failure IN (0, 1) AND machine_failure != verdict, false) AS conflicting
FROM (SELECT DISTINCT reading_id, machine_failure FROM sensor_readings) LEFT JOIN reviews USING (reading_id)
