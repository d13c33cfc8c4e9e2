-- uses: stored_nodes, node_ancestors
SELECT tree_id,
       node_no,
       a.feature,
       model_id,
       max(a.threshold) FILTER (NOT goes_left) AS lower_bound,
       min(a.threshold) FILTER (goes_left) AS upper_bound,
       max(max(distance)) OVER (PARTITION BY tree_id, node_no) AS depth,
       failure_share,
       samples
FROM stored_nodes n JOIN node_ancestors a USING (tree_id, node_no)
WHERE n.feature IS NULL
GROUP BY tree_id, node_no, a.feature, model_id, failure_share, samples
