-- One row per node and split above it, with the side that leads from the split to the node.
-- uses: stored_nodes
WITH RECURSIVE edges AS (
    SELECT tree_id, node_no AS parent_no, feature, threshold,
           unnest([left_child, right_child]) AS child_no, unnest([true, false]) AS goes_left
    FROM stored_nodes
    WHERE feature IS NOT NULL
), climb AS (
    SELECT tree_id, child_no AS node_no, parent_no AS ancestor_no, feature, threshold, goes_left, 1 AS distance
    FROM edges
    UNION ALL
    SELECT c.tree_id, c.node_no, e.parent_no, e.feature, e.threshold, e.goes_left, c.distance + 1
    FROM climb c JOIN edges e ON e.tree_id = c.tree_id AND e.child_no = c.ancestor_no
)
SELECT * FROM climb
