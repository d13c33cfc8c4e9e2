-- uses: stratified_split
SELECT reading_id,
       machine_type,
       machine_failure,
       count(*) OVER () / (count(DISTINCT machine_failure) OVER () * count(*) OVER (PARTITION BY machine_failure))
           AS balanced_weight,
       balanced_weight * CASE WHEN machine_failure = 1 AND machine_type = 'H' THEN 8
                              WHEN machine_failure = 1 AND machine_type = 'M' THEN 1.2 ELSE 1 END AS custom_weight
FROM stratified_split JOIN (SELECT DISTINCT reading_id, machine_type FROM sensor_readings) USING (reading_id)
WHERE split_name = 'train'
