WITH kept AS (
    SELECT sensor_id, event_ts, first(lower(trim(status, ' ')) ORDER BY received_ts, reading_id) AS status
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ts <= received_ts AND trim(status, ' ') <> ''
    GROUP BY sensor_id, event_ts
), marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS opens
    FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS version
    FROM marked
)
SELECT
    sensor_id,
    status,
    min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY sensor_id ORDER BY version) AS valid_to,
    count(*) AS n
FROM numbered
GROUP BY sensor_id, version, status
