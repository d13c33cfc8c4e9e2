-- uses: labelled_predictions
SELECT *,
       coalesce(sum(fn) OVER fleet / nullif(sum(fn + tp) OVER fleet, 0), 0) AS fleet_fnr,
       false_negative_rate - fleet_fnr > 0.05 AS lagging
FROM (
    SELECT plant_id,
           coalesce(machine_type, 'all') AS type_group,
           count(*) FILTER (machine_failure = 1 AND predicted = 1) AS tp,
           count(*) FILTER (machine_failure = 0 AND predicted = 1) AS fp,
           count(*) FILTER (machine_failure = 1 AND predicted = 0) AS fn,
           count(*) FILTER (machine_failure = 0 AND predicted = 0) AS tn,
           coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
           coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
    FROM labelled_predictions
    WHERE machine_type IN ('L', 'M', 'H')
    GROUP BY plant_id, ROLLUP (machine_type)
)
WINDOW fleet AS (PARTITION BY type_group)
