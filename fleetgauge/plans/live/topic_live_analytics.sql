WITH counted AS (
    SELECT DISTINCT reading_id, sensor_id, event_ts, temperature, humidity
    FROM ${valid_messages}
    WHERE msg_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
), marked AS (
    SELECT
        *,
        CASE WHEN temperature BETWEEN -50 AND 80 THEN temperature END AS real_temperature,
        event_ts > lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) + INTERVAL 90 MINUTE AS follows_pause
    FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS session
    FROM marked
), periods AS (
    SELECT
        sensor_id,
        kind,
        date_trunc(kind, event_ts) AS start_ts,
        start_ts + span AS end_ts,
        count(*) AS n,
        avg(real_temperature) AS avg_temperature
    FROM marked, (VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY)) AS kinds (kind, span)
    GROUP BY sensor_id, kind, span, start_ts
    UNION ALL
    SELECT sensor_id, 'session', min(event_ts), max(event_ts) + INTERVAL 90 MINUTE, count(*), avg(real_temperature)
    FROM numbered
    GROUP BY sensor_id, session
)
SELECT *
FROM periods
WHERE end_ts < (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM counted)
