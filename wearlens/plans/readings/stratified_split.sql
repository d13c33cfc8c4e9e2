WITH labelled AS (
    SELECT DISTINCT reading_id, machine_failure FROM sensor_readings WHERE machine_failure IN (0, 1)
), strata AS (
    SELECT *,
           CASE WHEN 1 IN (SELECT count(*) FROM labelled GROUP BY machine_failure) THEN 0
                ELSE machine_failure END AS stratum
    FROM labelled
)
SELECT reading_id,
       machine_failure,
       CASE WHEN row_number() OVER (PARTITION BY stratum ORDER BY md5('42|' || reading_id), reading_id)
                 <= round(count(*) OVER (PARTITION BY stratum) / 5) THEN 'test' ELSE 'train' END AS split_name
FROM strata
