-- uses: stored_nodes, prepare_features, node_visits
SELECT tree_id,
       node_no,
       count(reading_id) AS readings,
       count(*) FILTER (machine_failure IN (0, 1)) AS labelled,
       count(*) FILTER (machine_failure = 1) AS failures,
       failures / nullif(labelled, 0) AS failure_rate,
       coalesce(count(reading_id) / (SELECT nullif(count(*), 0) FROM prepare_features), 0) AS reading_share,
       max(samples / root_samples) AS training_share
FROM stored_nodes
LEFT JOIN (node_visits JOIN prepare_features USING (reading_id)) USING (tree_id, node_no)
WHERE model_id = (SELECT max(model_id) FROM forest_trees)
GROUP BY tree_id, node_no
