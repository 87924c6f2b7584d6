SELECT
    sensor_id,
    count(*) AS n_messages,
    count(DISTINCT msg_partition) AS n_partitions,
    count(*) - count(msg_key) AS n_null_keys,
    count(*) FILTER (msg_key <> encode(sensor_id::VARCHAR)) AS n_wrong_keys
FROM ${screened_messages}
WHERE reason IS NULL
GROUP BY sensor_id
HAVING n_partitions > 1 OR n_null_keys > 0 OR n_wrong_keys > 0
