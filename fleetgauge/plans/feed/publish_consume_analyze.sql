SELECT
    event_ts::DATE AS event_date,
    status,
    count(*) AS n,
    count(DISTINCT sensor_id) AS n_sensors,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts,
    avg(real_temperature) AS avg_temperature
FROM ${unique_readings}
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
