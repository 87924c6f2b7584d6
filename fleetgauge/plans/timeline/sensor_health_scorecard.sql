SELECT
    sensor_id,
    count(reading_id) AS n,
    max(received_ts) AS last_received_ts,
    (n - count(real_temperature)) / nullif(n, 0) AS bad_fraction,
    count(*) FILTER (lower(trim(status, ' ')) = 'error') / nullif(n, 0) AS error_fraction,
    count(*) FILTER (received_ts > event_ts + INTERVAL 10 MINUTE) / nullif(n, 0) AS late_fraction,
    CASE WHEN interval_s > 0 THEN
        count(DISTINCT date_diff('second', TIMESTAMP '2025-03-24', event_ts) // nullif(interval_s, 0))
            FILTER (event_ts >= TIMESTAMP '2025-03-24' AND event_ts < TIMESTAMP '2025-04-03')
        / ceil(864000 / interval_s)
    END AS availability
FROM sensors
LEFT JOIN ${unique_readings} USING (sensor_id)
GROUP BY sensor_id, interval_s
