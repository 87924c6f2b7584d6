WITH latest AS (
    SELECT reading_id, sensor_id, event_ts, temperature, humidity
    FROM ${valid_messages}
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT *, CASE WHEN reading_id IN (SELECT reading_id FROM sensor_readings) THEN 'updated' ELSE 'inserted' END AS origin
FROM latest
UNION ALL
SELECT DISTINCT reading_id, sensor_id, event_ts, temperature, humidity, 'archive'
FROM sensor_readings
ANTI JOIN latest USING (reading_id)
