-- Served predictions whose reading was inspected.
-- uses: served_predictions
SELECT *
FROM served_predictions
JOIN (SELECT DISTINCT reading_id, plant_id, machine_type, machine_failure FROM sensor_readings) USING (reading_id)
WHERE machine_failure IN (0, 1)
