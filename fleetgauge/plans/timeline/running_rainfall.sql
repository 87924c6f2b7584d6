SELECT
    reading_id, sensor_id, event_ts,
    sum(rainfall) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS running_total,
    sum(rainfall) OVER (PARTITION BY sensor_id, event_ts::DATE ORDER BY event_ts, reading_id) AS day_total
FROM ${unique_readings}
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(rainfall) AND rainfall >= 0
