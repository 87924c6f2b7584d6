SELECT sensor_id, reading_id, event_ts, msg_ts, temperature, humidity
FROM ${valid_messages}
WHERE event_ts <= msg_ts
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY event_ts DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC
) = 1
