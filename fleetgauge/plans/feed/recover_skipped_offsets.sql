WITH skipped AS (
    SELECT
        consumer,
        msg_partition,
        max(end_offset) OVER (
            PARTITION BY consumer, msg_partition
            ORDER BY start_offset, commit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS range_start,
        start_offset AS range_end
    FROM consumer_commits
    WHERE start_offset < end_offset
    QUALIFY range_start < range_end
)
SELECT
    skipped.*,
    count(msg_offset) - count(reason) AS n_valid,
    count(reason) AS n_invalid,
    min(event_ts) FILTER (reason IS NULL) AS first_ts,
    max(event_ts) FILTER (reason IS NULL) AS last_ts
FROM skipped
LEFT JOIN ${screened_messages} AS sent
    ON sent.msg_partition = skipped.msg_partition AND msg_offset >= range_start AND msg_offset < range_end
GROUP BY ALL
