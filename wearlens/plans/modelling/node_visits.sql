-- One row for every node that a reading passes, in every stored tree.
-- uses: stored_nodes, prepare_features, filled_values
WITH RECURSIVE walk AS (
    SELECT reading_id, tree_id, 0 AS node_no
    FROM (SELECT reading_id, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id FROM prepare_features)
    UNION ALL
    SELECT w.reading_id, w.tree_id, CASE WHEN v.value <= n.threshold THEN n.left_child ELSE n.right_child END
    FROM walk w
    JOIN stored_nodes n ON n.tree_id = w.tree_id AND n.node_no = w.node_no
    -- Every split finds its value. An inner join could be reordered, pairing all nodes with all readings by feature.
    LEFT JOIN filled_values v ON v.reading_id = w.reading_id AND v.feature = n.feature
    WHERE n.feature IS NOT NULL
)
SELECT * FROM walk
