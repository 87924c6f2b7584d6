WITH documents AS (
    SELECT reading_id, CASE WHEN try(json_type(props)) = 'OBJECT' THEN props END AS doc
    FROM ${unique_readings}
    WHERE props IS NOT NULL
)
SELECT
    reading_id,
    doc IS NOT NULL AS parsed,
    CASE WHEN json_type(doc, '$.fw') = 'VARCHAR' THEN doc ->> '$.fw' END AS firmware,
    CASE WHEN json_type(doc, '$.retries') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.retries' AS BIGINT)
    END AS retries,
    CASE WHEN json_type(doc, '$.tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.tags[*]'))
        THEN json_extract_string(doc, '$.tags[*]')
    END AS tags,
    CASE WHEN json_type(doc, '$.note') = 'VARCHAR' THEN length(doc ->> '$.note')::INT END AS note_chars
FROM documents
