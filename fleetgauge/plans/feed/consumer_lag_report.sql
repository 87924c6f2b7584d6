WITH commits AS (
    SELECT consumer, increment_no, msg_partition, committed_ts, end_offset
    FROM consumer_commits
    WHERE end_offset IS NOT NULL AND committed_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY consumer, increment_no, msg_partition ORDER BY committed_ts DESC, commit_id DESC
    ) = 1
), ends AS (
    SELECT commits.*, max(msg_offset) + 1 AS log_end_offset
    FROM commits
    LEFT JOIN sensor_messages AS sent ON sent.msg_partition = commits.msg_partition AND msg_ts <= committed_ts
    GROUP BY ALL
), waiting AS (
    SELECT ends.*, count(msg_offset) AS n_waiting, arg_min(msg_ts, msg_offset) AS next_sent
    FROM ends
    LEFT JOIN sensor_messages AS sent
        ON sent.msg_partition = ends.msg_partition AND msg_offset >= end_offset AND msg_offset < log_end_offset
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n_waiting, next_sent),
    CASE WHEN n_waiting > 0 THEN log_end_offset - end_offset ELSE 0 END AS offsets_behind,
    n_waiting,
    greatest((epoch_us(committed_ts) - epoch_us(next_sent)) / 1e6, 0) AS seconds_behind
FROM waiting
