-- uses: features_before_filling, measured_values
SELECT reading_id, machine_id, ts, type_code, air_temp_k, process_temp_k, temp_diff, rpm, torque_nm, tool_wear_min,
       power_w, tool_wear_torque, osf_risk, missing_features
FROM features_before_filling
JOIN (SELECT reading_id, 10 - count(*) AS missing_features FROM measured_values GROUP BY reading_id)
    USING (reading_id)
