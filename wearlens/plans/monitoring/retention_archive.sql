SELECT source_table,
       date_trunc('month', at_time)::date AS month_start,
       count(*) AS records,
       min(id) AS min_id,
       max(id) AS max_id,
       sum(nulls)::bigint AS null_values,
       sum(bytes)::bigint AS text_bytes,
       (max(at_time) + INTERVAL 15 YEAR)::date AS retain_until
FROM (
    SELECT 'sensor_readings' AS source_table, reading_id AS id, received_at AS at_time,
           list_sum([reading_id IS NULL, machine_id IS NULL, plant_id IS NULL, ts IS NULL, received_at IS NULL,
                     machine_type IS NULL, air_temp_k IS NULL, process_temp_k IS NULL, rpm IS NULL, torque_nm IS NULL,
                     tool_wear_min IS NULL, machine_failure IS NULL, twf IS NULL, hdf IS NULL, pwf IS NULL,
                     osf IS NULL, rnf IS NULL]::int[]) AS nulls,
           strlen(concat(machine_type)) AS bytes
    FROM (SELECT DISTINCT * FROM sensor_readings)
    UNION ALL
    SELECT 'run_artifacts', artifact_id, written_at,
           list_sum([artifact_id IS NULL, run_id IS NULL, file_name IS NULL, written_at IS NULL, body IS NULL]::int[]),
           strlen(concat(file_name, body))
    FROM run_artifacts
)
GROUP BY ALL
