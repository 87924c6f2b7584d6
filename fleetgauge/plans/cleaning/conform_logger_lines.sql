SELECT
    file_id,
    line_no,
    CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN try_cast(fields[1] AS BIGINT) END AS sensor_id,
    CASE WHEN regexp_full_match(fields[2], '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d')
        THEN try_strptime(fields[2], ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S'])
    END AS event_ts,
    nullif(replace(regexp_extract(fields[3], '^-?\d+([.,]\d+)?$'), ',', '.'), '')::DOUBLE AS temperature,
    nullif(replace(regexp_extract(fields[4], '^-?\d+([.,]\d+)?$'), ',', '.'), '')::DOUBLE AS humidity,
    nullif(fields[5], '') AS note
FROM ${logger_fields}
WHERE len(fields) = 5
