-- uses: forest_scores
SELECT reading_id, model_id, 1 - failure_prob AS no_failure_prob, failure_prob, predicted
FROM forest_scores
WHERE model_id = (SELECT max(model_id) FROM forest_trees)
