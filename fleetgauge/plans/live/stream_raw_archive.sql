SELECT
    msg_partition, msg_offset, msg_ts,
    octet_length(msg_key)::INT AS key_bytes,
    len(headers)::INT AS n_headers,
    sha256(msg_value) AS value_sha256
FROM sensor_messages
