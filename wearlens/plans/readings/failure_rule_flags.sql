-- uses: features_before_filling
SELECT reading_id,
       machine_id,
       CASE WHEN temp_diff + rpm IS NOT NULL THEN temp_diff < 8.6::DOUBLE AND rpm < 1380 END AS hdf_rule,
       power_w < 3500 OR power_w > 9000 AS pwf_rule,
       tool_wear_torque > 11000 + 1000 * type_code AS osf_rule,
       coalesce(hdf_rule OR pwf_rule OR osf_rule, false) AS any_rule
FROM (SELECT reading_id FROM sensor_readings) JOIN features_before_filling USING (reading_id)
