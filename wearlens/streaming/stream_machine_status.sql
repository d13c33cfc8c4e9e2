-- uses: features_before_filling
SELECT machine_id,
       count(*) OVER machine AS readings,
       count(*) FILTER (machine_failure = 1) OVER machine AS failures,
       max(ts) FILTER (machine_failure = 1) OVER machine AS last_failure_ts,
       reading_id AS last_reading_id,
       ts AS last_ts,
       tool_wear_min::BIGINT AS tool_wear_min,
       osf_risk,
       osf_risk > 1 AS at_risk
FROM features_before_filling
WHERE ts IS NOT NULL
WINDOW machine AS (PARTITION BY machine_id)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, reading_id DESC) = 1
