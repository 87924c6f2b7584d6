SELECT msg_partition, msg_offset, reason, octet_length(msg_value) AS value_bytes
FROM ${screened_messages}
WHERE reason IS NOT NULL
