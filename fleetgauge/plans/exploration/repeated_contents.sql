-- The duplicate report without its content hash.
SELECT min(reading_id) AS first_reading_id, sensor_id, event_ts, count(*) AS copies, count(DISTINCT reading_id) AS n_ids
FROM sensor_readings
GROUP BY sensor_id, event_ts, temperature, humidity, pressure
HAVING count(*) > 1
