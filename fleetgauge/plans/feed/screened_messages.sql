-- Every record with its decoded fields, and the reason why it is invalid, if it is.
WITH fields AS (
    SELECT
        *,
        [
            coalesce(kind, 'NULL')
            FOR kind IN json_type(doc, ['$.reading_id', '$.sensor_id', '$.event_ts', '$.temperature', '$.humidity'])
        ] AS kinds,
        try_cast(doc ->> '$.reading_id' AS BIGINT) AS reading_id,
        try_cast(doc ->> '$.sensor_id' AS BIGINT) AS sensor_id,
        CASE WHEN (doc ->> '$.event_ts') SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)'
            THEN timezone('UTC', try_cast(doc ->> '$.event_ts' AS TIMESTAMPTZ))
        END AS event_ts,
        try_cast(doc ->> '$.temperature' AS DOUBLE) AS temperature,
        try_cast(doc ->> '$.humidity' AS DOUBLE) AS humidity
    FROM ${json_messages}
)
SELECT
    *,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN list_contains(kinds[1:3], 'NULL') THEN 'missing_field'
        WHEN NOT list_has_all(['BIGINT', 'UBIGINT'], kinds[1:2]) OR reading_id IS NULL OR sensor_id IS NULL
            OR kinds[3] <> 'VARCHAR'
            OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], kinds[4:5]) THEN 'bad_type'
        WHEN event_ts IS NULL THEN 'bad_time'
    END AS reason
FROM fields
