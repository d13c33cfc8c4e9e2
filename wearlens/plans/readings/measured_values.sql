-- One row per reading and unfilled feature that has a value.
-- uses: features_before_filling
SELECT reading_id, machine_id, plant_id, ts, machine_type, feature, value
FROM features_before_filling
UNPIVOT (value FOR feature IN (type_code, air_temp_k, process_temp_k, temp_diff, rpm, torque_nm, tool_wear_min,
                               power_w, tool_wear_torque, osf_risk))
