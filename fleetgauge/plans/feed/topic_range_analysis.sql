WITH kept AS (
    SELECT sensor_id, event_ts, CASE WHEN temperature BETWEEN -50 AND 80 THEN temperature END AS real_temperature
    FROM ${valid_messages}
    WHERE msg_ts >= TIMESTAMP '2025-04-02 06:00:00' AND msg_ts < TIMESTAMP '2025-04-03 06:00:00'
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT
    sensor_id,
    count(*) AS n,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts,
    min(real_temperature) AS min_temperature,
    avg(real_temperature) AS avg_temperature,
    max(real_temperature) AS max_temperature
FROM kept
GROUP BY sensor_id
