SELECT
    sensor_id,
    event_ts::DATE AS event_date,
    count(*) AS n,
    count(real_temperature) AS n_temperature,
    avg(real_temperature) AS avg_temperature,
    min(real_temperature) AS min_temperature,
    max(real_temperature) AS max_temperature,
    max(received_ts) AS last_received_ts
FROM ${unique_readings}
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
