SELECT sensor_id, hour_start
FROM sensors
JOIN (SELECT DISTINCT date_trunc('hour', received_ts) AS hour_start FROM sensor_readings)
    ON installed_on IS NULL OR hour_start >= installed_on
EXCEPT
SELECT sensor_id, date_trunc('hour', event_ts) FROM sensor_readings
