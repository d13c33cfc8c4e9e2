-- uses: labelled_predictions
SELECT *,
       threshold = max(threshold) FILTER (false_negative_rate <= 0.08::DOUBLE)
                   OVER (PARTITION BY model_tag, machine_type) AS recommended
FROM (
    SELECT DISTINCT model_tag, machine_type, failure_prob AS threshold,
           count(*) FILTER (machine_failure = 1) OVER at_or_above AS tp,
           count(*) FILTER (machine_failure = 0) OVER at_or_above AS fp,
           count(*) FILTER (machine_failure = 1) OVER whole - tp AS fn,
           count(*) FILTER (machine_failure = 0) OVER whole - fp AS tn,
           coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
           coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
    FROM labelled_predictions
    WHERE machine_type IN ('L', 'M', 'H')
    WINDOW whole AS (PARTITION BY model_tag, machine_type),
           at_or_above AS (PARTITION BY model_tag, machine_type ORDER BY failure_prob DESC)
)
