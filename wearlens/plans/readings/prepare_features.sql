-- uses: features_before_filling
SELECT reading_id,
       machine_type,
       coalesce(type_code,
                (SELECT type_code FROM features_before_filling WHERE type_code IS NOT NULL
                 GROUP BY type_code ORDER BY count(*) DESC, type_code LIMIT 1), 0) AS type_code,
       coalesce(air_temp_k, median(air_temp_k) OVER (), 0) AS air_temp_k,
       coalesce(process_temp_k, median(process_temp_k) OVER (), 0) AS process_temp_k,
       coalesce(temp_diff, median(temp_diff) OVER (), 0) AS temp_diff,
       coalesce(rpm, median(rpm) OVER (), 0) AS rpm,
       coalesce(torque_nm, median(torque_nm) OVER (), 0) AS torque_nm,
       coalesce(tool_wear_min, median(tool_wear_min) OVER (), 0) AS tool_wear_min,
       coalesce(power_w, median(power_w) OVER (), 0) AS power_w,
       coalesce(tool_wear_torque, median(tool_wear_torque) OVER (), 0) AS tool_wear_torque,
       osf_risk,
       machine_failure
FROM features_before_filling
