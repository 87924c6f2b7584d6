-- The rows that arrived within ten minutes of their measurement, repeats included.
SELECT *, CASE WHEN temperature BETWEEN -50 AND 80 THEN temperature END AS real_temperature
FROM sensor_readings
WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
