SELECT DISTINCT reading_id, sensor_id, event_ts, received_ts, temperature, humidity
FROM sensor_readings
