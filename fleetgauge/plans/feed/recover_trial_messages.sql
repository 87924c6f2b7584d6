WITH trials AS (
    SELECT
        msg_partition,
        msg_offset,
        try_cast(doc ->> '$.sensor' AS BIGINT) AS sensor_id,
        try_cast(doc ->> '$.epoch' AS BIGINT) AS seconds,
        try_cast(doc ->> '$.temp_f' AS DOUBLE) AS fahrenheit
    FROM ${json_messages}
    WHERE json_type(doc, '$.sensor') IN ('BIGINT', 'UBIGINT')
        AND json_type(doc, '$.epoch') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(doc, '$.temp_f'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
)
SELECT
    msg_partition, msg_offset, sensor_id,
    make_timestamp(seconds * 1000000) AS event_ts,
    (fahrenheit - 32) * 5 / 9 AS temperature
FROM trials
WHERE sensor_id IS NOT NULL AND seconds BETWEEN 0 AND 4102444800
