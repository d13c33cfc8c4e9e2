-- Each logged prediction once, with the earliest oversight entry on its reading at or after it.
SELECT p.*, o.entry_id, o.logged_at, o.review_action, o.human_decision
FROM prediction_log p
LEFT JOIN oversight_log o ON o.reading_id = p.reading_id AND o.logged_at >= p.scored_at
QUALIFY row_number() OVER (PARTITION BY p.prediction_id ORDER BY o.logged_at, o.entry_id) = 1
