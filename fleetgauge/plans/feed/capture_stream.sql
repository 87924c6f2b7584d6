SELECT
    msg_partition, msg_offset, msg_ts, msg_ts::DATE AS capture_date,
    reading_id, sensor_id, event_ts, temperature, humidity
FROM ${valid_messages}
