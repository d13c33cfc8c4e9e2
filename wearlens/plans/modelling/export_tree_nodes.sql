-- uses: stored_nodes, node_ancestors
SELECT tree_id,
       node_no,
       model_id,
       parent_no,
       coalesce(splits_above, 0) AS depth,
       CASE WHEN feature IS NULL THEN 'leaf' WHEN splits_above = 5 THEN 'cut' ELSE 'split' END AS node_kind,
       feature,
       threshold,
       gini,
       samples / root_samples AS sample_share,
       failure_share,
       CASE WHEN weight_failure > weight_ok THEN 'Failure' ELSE 'No Failure' END AS majority_class
FROM stored_nodes
LEFT JOIN (
    SELECT tree_id, node_no, arg_min(ancestor_no, distance) AS parent_no, count(*) AS splits_above
    FROM node_ancestors
    GROUP BY tree_id, node_no
) USING (tree_id, node_no)
WHERE coalesce(splits_above, 0) <= 5
