SELECT
    reading_id, sensor_id, event_ts,
    (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER by_time)) / 1e6 AS gap_seconds,
    CASE WHEN interval_s > 0 THEN gap_seconds > 2 * interval_s::BIGINT END AS overdue
FROM ${unique_readings}
LEFT JOIN sensors USING (sensor_id)
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id)
