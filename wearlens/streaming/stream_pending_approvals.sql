SELECT DISTINCT *
FROM prediction_log p
WHERE isfinite(failure_prob) AND failure_prob > 0.5 AND failure_prob <= 1
  AND NOT EXISTS (
      SELECT 1
      FROM oversight_log o
      WHERE o.reading_id = p.reading_id AND o.logged_at >= p.scored_at
        AND upper(trim(o.review_action)) IN ('APPROVED', 'OVERRIDE')
  )
