WITH steps AS (
    SELECT
        *,
        lag(msg_offset) OVER by_offset AS previous_offset,
        lag(msg_ts) OVER by_offset AS previous_ts,
        count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
    FROM sensor_messages
    WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT
    msg_partition,
    count(*) AS n_messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    coalesce(sum(msg_offset - previous_offset - 1), 0)::BIGINT AS n_missing,
    count(*) FILTER (msg_offset > previous_offset + 1) AS n_gaps,
    count(*) FILTER (msg_ts < previous_ts) AS n_reversals,
    count(*) - count(msg_key) AS n_null_keys,
    max(key_messages) AS top_key_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM steps
GROUP BY msg_partition
