SELECT
    sensor_id,
    count(*) AS n,
    count(*) FILTER (lower(trim(status, ' ')) = 'error') AS n_errors,
    sum(rainfall) FILTER (isfinite(rainfall)) AS rainfall_sum,
    avg(temperature) FILTER (temperature BETWEEN -50 AND 80) AS avg_temperature,
    max(temperature) FILTER (temperature BETWEEN -50 AND 80) AS max_temperature,
    max(received_ts) AS last_received_ts
FROM sensor_readings
GROUP BY sensor_id
