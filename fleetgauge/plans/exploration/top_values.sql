WITH texts AS (
    SELECT sensor_id::VARCHAR AS sensor_id, status, battery::VARCHAR AS battery, rssi::VARCHAR AS rssi
    FROM ${unique_readings}
), counts AS (
    SELECT column_name, value_text, count(*) AS n
    FROM texts UNPIVOT (value_text FOR column_name IN (sensor_id, status, battery, rssi))
    GROUP BY ALL
)
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value_text)::INT AS place,
    value_text,
    n,
    n / sum(n) OVER (PARTITION BY column_name) AS fraction
FROM counts
QUALIFY place <= 10
