WITH carried AS (
    SELECT
        reading_id, sensor_id, event_ts, real_temperature,
        last_value(real_temperature IGNORE NULLS) OVER so_far AS last_temperature,
        last_value(CASE WHEN real_temperature IS NOT NULL THEN event_ts END IGNORE NULLS) OVER so_far
            >= event_ts - INTERVAL 3 HOUR AS is_recent
    FROM ${unique_readings}
    WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id)
)
SELECT
    reading_id, sensor_id, event_ts,
    CASE WHEN is_recent THEN last_temperature END AS temperature,
    CASE WHEN real_temperature IS NOT NULL THEN 'measured' WHEN is_recent THEN 'carried' ELSE 'missing' END AS fill_kind
FROM carried
