SELECT
    sensor_id,
    date_trunc('hour', event_ts) AS window_start,
    count(*) AS n,
    avg(temperature) FILTER (temperature BETWEEN -50 AND 80) AS avg_temperature,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity
FROM (SELECT DISTINCT reading_id, sensor_id, event_ts, temperature, humidity FROM ${valid_messages})
GROUP BY ALL
