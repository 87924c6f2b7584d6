WITH arrivals AS (
    SELECT
        sensor_id,
        (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS delay,
        (epoch_us(max(event_ts) OVER earlier) - epoch_us(event_ts)) / 1e6 AS behind
    FROM ${unique_readings}
    WHERE sensor_id IS NOT NULL AND event_ts <= received_ts
    WINDOW earlier AS (
        PARTITION BY sensor_id ORDER BY received_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    sensor_id,
    count(*) AS n,
    count(*) FILTER (behind > 0) AS n_out_of_order,
    greatest(max(behind), 0) AS max_behind_seconds,
    median(delay) AS median_delay_seconds,
    max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY sensor_id
