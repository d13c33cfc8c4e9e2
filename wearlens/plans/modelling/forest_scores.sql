-- Every reading scored by every stored forest.
-- uses: stored_nodes, node_visits
SELECT reading_id, model_id, avg(failure_share) AS failure_prob, (failure_prob > 0.5)::INT AS predicted
FROM node_visits JOIN stored_nodes USING (tree_id, node_no)
WHERE feature IS NULL
GROUP BY reading_id, model_id
