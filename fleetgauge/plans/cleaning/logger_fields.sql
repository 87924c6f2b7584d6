-- The unquoted and trimmed fields of every logger line below the header; no fields if its quoting is broken.
WITH split AS (
    SELECT file_id, line_no, line_text, regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1) AS raw
    FROM logger_lines
    WHERE line_no <> 1
)
SELECT
    file_id,
    line_no,
    CASE WHEN list_bool_and([NOT regexp_matches(f, '^ *"') OR regexp_full_match(f, ' *"([^"]|"")*" *') FOR f IN raw])
        THEN [
            CASE WHEN starts_with(trim(f, ' '), '"')
                THEN trim(replace(trim(f, ' ')[2:-2], '""', '"'), ' ')
                ELSE trim(f, ' ')
            END
            FOR f IN raw
        ]
    END AS fields
FROM split
