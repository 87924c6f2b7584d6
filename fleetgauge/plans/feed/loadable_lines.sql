-- The logger lines with five fields, an integer sensor and a real time; the measures are still text.
SELECT
    file_id,
    line_no,
    try_cast(fields[1] AS BIGINT) AS sensor_id,
    try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS event_ts,
    nullif(fields[3], '') AS temperature,
    nullif(fields[4], '') AS humidity
FROM ${logger_fields}
WHERE len(fields) = 5
    AND regexp_full_match(fields[1], '[+-]?\d+') AND sensor_id IS NOT NULL
    AND regexp_full_match(fields[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND event_ts IS NOT NULL
