-- Each reading once, with its type group and its ten features before any gap is filled.
SELECT *,
       CASE WHEN machine_type IN ('L', 'M', 'H') THEN machine_type ELSE 'other' END AS type_group,
       CASE machine_type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END AS type_code,
       process_temp_k - air_temp_k AS temp_diff,
       torque_nm * rpm * 2 * pi() / 60 AS power_w,
       tool_wear_min * torque_nm AS tool_wear_torque,
       coalesce(tool_wear_min * torque_nm
                / CASE machine_type WHEN 'L' THEN 11000 WHEN 'M' THEN 12000 WHEN 'H' THEN 13000 END, 0) AS osf_risk
FROM (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(air_temp_k) THEN air_temp_k END AS air_temp_k,
        CASE WHEN isfinite(process_temp_k) THEN process_temp_k END AS process_temp_k,
        CASE WHEN isfinite(torque_nm) THEN torque_nm END AS torque_nm,
        rpm::DOUBLE AS rpm,
        tool_wear_min::DOUBLE AS tool_wear_min)
    FROM sensor_readings
)
