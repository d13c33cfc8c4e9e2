-- One row per reading and filled feature.
-- uses: prepare_features
SELECT reading_id, feature, value
FROM prepare_features
UNPIVOT (value FOR feature IN (type_code, air_temp_k, process_temp_k, temp_diff, rpm, torque_nm, tool_wear_min,
                               power_w, tool_wear_torque, osf_risk))
