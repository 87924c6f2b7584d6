-- The valid messages, decoded.
SELECT msg_partition, msg_offset, msg_ts, reading_id, sensor_id, event_ts, temperature, humidity
FROM ${screened_messages}
WHERE reason IS NULL
