WITH fields AS (
    SELECT
        decode([header FOR header IN headers IF header.header_key = 'producer'][-1].header_value) AS producer,
        field.key AS field_name,
        CASE field.type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number'
            ELSE lower(field.type)
        END AS json_type,
        msg_ts
    FROM ${json_messages}, json_each(doc) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY msg_partition, msg_offset, field.key)
)
SELECT producer, field_name, json_type, count(*) AS n_messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM fields
GROUP BY ALL
