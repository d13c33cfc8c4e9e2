-- uses: features_before_filling, measured_values
WITH per_feature AS (
    SELECT feature,
           (SELECT count(*) FROM features_before_filling) AS cells,
           (SELECT count(*) FROM features_before_filling) - count(value) AS missing_count,
           coalesce(CASE WHEN feature = 'type_code'
                         THEN (SELECT value FROM measured_values WHERE feature = 'type_code'
                               GROUP BY value ORDER BY count(*) DESC, value LIMIT 1)
                         ELSE median(value) END, 0) AS fill_value
    FROM (SELECT unnest(['type_code', 'air_temp_k', 'process_temp_k', 'temp_diff', 'rpm', 'torque_nm',
                         'tool_wear_min', 'power_w', 'tool_wear_torque', 'osf_risk']) AS feature)
    LEFT JOIN measured_values USING (feature)
    GROUP BY feature
)
SELECT feature, cells, missing_count, coalesce(100 * missing_count / nullif(cells, 0), 0) AS missing_pct, fill_value
FROM (FROM per_feature UNION ALL SELECT 'all', sum(cells)::BIGINT, sum(missing_count)::BIGINT, NULL FROM per_feature)
