WITH heard AS (SELECT DISTINCT sensor_id, event_ts FROM ${on_time_rows} WHERE sensor_id IS NOT NULL)
SELECT
    sensor_id,
    event_ts AS last_seen_ts,
    event_ts + to_seconds(3 * CASE WHEN interval_s > 0 THEN interval_s::BIGINT ELSE 3600 END) AS alert_ts
FROM heard
LEFT JOIN sensors USING (sensor_id)
QUALIFY coalesce(lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) > alert_ts, true)
    AND alert_ts < max(event_ts) OVER () - INTERVAL 10 MINUTE
