WITH baseline AS (
    SELECT
        sensor_id,
        hour(event_ts) // 3 AS slot,
        avg(temperature) AS expected,
        greatest(stddev_samp(temperature), 0.5) AS spread
    FROM ${timed_temperatures}
    WHERE received_ts < TIMESTAMP '2025-04-02'
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    msg_partition, msg_offset, sensor_id, temperature, expected, spread,
    abs(temperature - expected) > 4 * spread + 1e-9 AS is_anomaly
FROM (SELECT *, hour(event_ts) // 3 AS slot FROM ${valid_messages} WHERE temperature IS NOT NULL)
LEFT JOIN baseline USING (sensor_id, slot)
