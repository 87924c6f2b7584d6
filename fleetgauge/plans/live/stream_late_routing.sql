SELECT
    date_trunc('hour', received_ts) AS received_hour,
    count(*) FILTER (delay BETWEEN 0 AND 600) AS n_on_time,
    count(*) FILTER (delay > 600) AS n_late,
    count(*) FILTER (delay < 0) AS n_future,
    count(*) FILTER (delay IS NULL) AS n_no_time,
    max(delay) FILTER (delay > 600) AS max_late_seconds
FROM (SELECT received_ts, (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM sensor_readings)
GROUP BY ALL
