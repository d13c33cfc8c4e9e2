-- uses: prepare_features
SELECT reading_id,
       CASE WHEN machine_type = 'H' THEN 1 ELSE 0 END AS type_h,
       type_h * torque_nm AS type_h_torque,
       type_h * power_w AS type_h_power,
       type_h * tool_wear_torque AS type_h_wear_torque,
       type_h * rpm AS type_h_rpm,
       type_h * temp_diff AS type_h_temp_diff
FROM prepare_features
