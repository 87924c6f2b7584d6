-- Each reading with a sensor, a time and a real temperature, once.
SELECT DISTINCT reading_id, sensor_id, event_ts, received_ts, temperature
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND temperature BETWEEN -50 AND 80
