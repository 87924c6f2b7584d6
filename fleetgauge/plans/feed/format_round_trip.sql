SELECT unnest(['parquet', 'json', 'csv']) AS file_format, *
FROM (
    SELECT
        received_ts::DATE AS received_date,
        count(*) AS n_rows,
        count(*) FILTER (NOT isfinite(temperature)) AS n_nonfinite,
        count(*) FILTER (status IS NULL) AS n_null_status,
        count(*) FILTER (status = '') AS n_empty_status,
        sum(coalesce(length(status), 0) + coalesce(length(props), 0))::BIGINT AS text_chars,
        max(event_ts) AS max_event_ts
    FROM sensor_readings
    GROUP BY ALL
)
