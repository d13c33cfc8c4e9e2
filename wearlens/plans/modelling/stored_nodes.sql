-- One row per node of every stored tree.
SELECT *,
       weight_ok + weight_failure AS weight,
       weight_failure / weight AS failure_share,
       2 * failure_share * (1 - failure_share) AS gini
FROM (
    SELECT tree_id, model_id, nodes[1].samples AS root_samples, generate_subscripts(nodes, 1) - 1 AS node_no,
           unnest(nodes, recursive := true)
    FROM forest_trees
)
