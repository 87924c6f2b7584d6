WITH counted AS (
    SELECT
        *,
        event_ts > lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) + INTERVAL 90 MINUTE AS follows_pause
    FROM ${on_time_rows}
    WHERE sensor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS session
    FROM counted
)
SELECT
    sensor_id,
    min(event_ts) AS session_start,
    max(event_ts) + INTERVAL 90 MINUTE AS session_end,
    count(*) AS n,
    avg(real_temperature) AS avg_temperature
FROM numbered
GROUP BY sensor_id, session
HAVING session_end <= (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM counted)
