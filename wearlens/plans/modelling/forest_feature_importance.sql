-- uses: stored_nodes
WITH splits AS (
    SELECT n.model_id, n.tree_id, n.feature, n.weight * n.gini - l.weight * l.gini - r.weight * r.gini AS gain,
           sum(gain) OVER (PARTITION BY n.tree_id) AS tree_gain
    FROM stored_nodes n
    JOIN stored_nodes l ON l.tree_id = n.tree_id AND l.node_no = n.left_child
    JOIN stored_nodes r ON r.tree_id = n.tree_id AND r.node_no = n.right_child
), summed AS (
    SELECT model_id, feature, count(gain) AS split_count, sum(gain / tree_gain) FILTER (tree_gain > 0) AS shares
    FROM (
        SELECT DISTINCT model_id,
               unnest(['type_code', 'air_temp_k', 'process_temp_k', 'temp_diff', 'rpm', 'torque_nm',
                       'tool_wear_min', 'power_w', 'tool_wear_torque', 'osf_risk']) AS feature
        FROM forest_trees
    )
    LEFT JOIN splits USING (model_id, feature)
    GROUP BY model_id, feature
)
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS rank_no
FROM (
    SELECT model_id, feature, coalesce(shares / sum(shares) OVER (PARTITION BY model_id), 0) AS importance, split_count
    FROM summed
)
