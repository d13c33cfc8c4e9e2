-- The labelled readings with the current forest's prediction.
-- uses: prepare_features, score_readings
SELECT machine_type, machine_failure, predicted
FROM prepare_features JOIN score_readings USING (reading_id)
WHERE machine_failure IN (0, 1)
