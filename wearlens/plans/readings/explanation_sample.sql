-- uses: prepare_features, stratified_split
SELECT reading_id,
       row_number() OVER (ORDER BY md5('sample|42|' || reading_id), reading_id) AS sample_no,
       machine_failure,
       * EXCLUDE (reading_id, machine_type, machine_failure)
FROM prepare_features
WHERE reading_id IN (SELECT reading_id FROM stratified_split WHERE split_name = 'train')
QUALIFY sample_no <= 100
