-- The loadable lines whose measures are empty or plausible; of those that share a sensor and a time, the first.
WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(temperature, '-?\d+(\.\d+)?') THEN temperature::DOUBLE END AS degrees,
        CASE WHEN regexp_full_match(humidity, '-?\d+(\.\d+)?') THEN humidity::DOUBLE END AS percent
    FROM ${loadable_lines}
)
SELECT sensor_id, event_ts, degrees AS temperature, percent AS humidity, file_id, line_no
FROM typed
WHERE (typed.temperature IS NULL OR degrees BETWEEN -50 AND 80)
    AND (typed.humidity IS NULL OR percent BETWEEN 0 AND 100)
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY file_id, line_no) = 1
