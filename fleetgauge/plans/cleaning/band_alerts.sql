SELECT
    reading_id, sensor_id, event_ts, temperature,
    CASE WHEN temperature < 5 THEN 'low' ELSE 'high' END AS band,
    CASE WHEN temperature < 5 THEN 5 - temperature ELSE temperature - 35 END AS excess
FROM ${unique_readings}
WHERE real_temperature NOT BETWEEN 5 AND 35
