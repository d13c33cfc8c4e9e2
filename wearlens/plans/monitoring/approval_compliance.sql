-- uses: first_reviews
SELECT model_tag,
       date_trunc('month', scored_at)::DATE AS month_start,
       count(*) AS alerts,
       count(entry_id) AS reviewed,
       count(*) FILTER (upper(trim(review_action)) = 'APPROVED') AS approved,
       count(*) FILTER (upper(trim(review_action)) = 'OVERRIDE') AS overridden,
       reviewed / alerts AS review_rate,
       median(epoch(logged_at - scored_at)) AS median_wait_s,
       max(epoch(logged_at - scored_at)) AS max_wait_s
FROM first_reviews
WHERE isfinite(failure_prob) AND failure_prob > 0.5 AND failure_prob <= 1
GROUP BY model_tag, month_start
