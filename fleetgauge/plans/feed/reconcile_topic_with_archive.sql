WITH archived AS (
    SELECT reading_id, sensor_id, event_ts, CASE WHEN isfinite(temperature) THEN temperature END AS temperature
    FROM ${unique_readings}
    WHERE received_ts >= (SELECT min(msg_ts)::DATE FROM sensor_messages)
)
SELECT
    coalesce(a.reading_id, m.reading_id) AS reading_id,
    count(m.reading_id) AS n_messages,
    CASE
        WHEN n_messages = 0 THEN 'archive_only'
        WHEN count(a.reading_id) = 0 THEN 'topic_only'
        WHEN bool_or(
            a.sensor_id IS DISTINCT FROM m.sensor_id
            OR a.event_ts IS DISTINCT FROM m.event_ts
            OR a.temperature IS DISTINCT FROM m.temperature
        ) THEN 'differs'
        WHEN n_messages > 1 THEN 'repeated'
        ELSE 'match'
    END AS outcome
FROM archived AS a
FULL JOIN ${valid_messages} AS m ON a.reading_id = m.reading_id
GROUP BY 1
