SELECT reading_id,
       machine_type,
       fitted_code,
       CASE fitted_code WHEN 0 THEN 11000 WHEN 1 THEN 12000 WHEN 2 THEN 13000 END AS osf_threshold,
       coalesce(CASE WHEN isfinite(torque_nm) THEN tool_wear_min * torque_nm / osf_threshold END, 0) AS osf_risk
FROM (
    SELECT *,
           CASE WHEN machine_type IS NOT NULL
                THEN dense_rank() OVER (ORDER BY machine_type NULLS LAST) - 1 END AS fitted_code
    FROM sensor_readings
)
