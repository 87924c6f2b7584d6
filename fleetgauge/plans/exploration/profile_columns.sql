WITH integers AS (
    SELECT
        column_name, count(*) AS n_rows, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
        min(value)::DOUBLE AS min_number, max(value)::DOUBLE AS max_number
    FROM sensor_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (reading_id, sensor_id, battery, rssi))
    GROUP BY ALL
), doubles AS (
    SELECT
        column_name, count(*) AS n_rows, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
        count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
        min(value) FILTER (isfinite(value)) AS min_number, max(value) FILTER (isfinite(value)) AS max_number
    FROM sensor_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (temperature, humidity, pressure, rainfall))
    GROUP BY ALL
), times AS (
    SELECT
        column_name, count(*) AS n_rows, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
        min(value) AS min_time, max(value) AS max_time
    FROM sensor_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (event_ts, received_ts))
    GROUP BY ALL
), texts AS (
    SELECT
        column_name, count(*) AS n_rows, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
        min(value) AS min_text, max(value) AS max_text
    FROM sensor_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, props))
    GROUP BY ALL
)
SELECT
    column_name,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(n_rows - n_values, 0) AS n_null,
    coalesce(n_nonfinite, 0) AS n_nonfinite,
    coalesce(n_distinct, 0) AS n_distinct,
    min_number, max_number, min_time, max_time, min_text, max_text
FROM (SELECT column_name FROM (DESCRIBE sensor_readings))
LEFT JOIN (
    FROM integers UNION ALL BY NAME FROM doubles UNION ALL BY NAME FROM times UNION ALL BY NAME FROM texts
) USING (column_name)
