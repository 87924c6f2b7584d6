WITH counts AS (
    SELECT
        count(*) AS n_rows,
        count(*) FILTER (r.sensor_id IS NULL) AS missing_sensor,
        count(*) FILTER (r.sensor_id IS NOT NULL AND sensors.sensor_id IS NULL) AS unknown_sensor,
        count(*) FILTER (event_ts IS NULL) AS missing_time,
        count(*) FILTER (event_ts > received_ts) AS future_time,
        count(*) FILTER (received_ts > event_ts + INTERVAL 10 MINUTE) AS late,
        count(*) FILTER (temperature IS NULL OR isnan(temperature)) AS missing_temperature,
        count(*) FILTER (NOT isnan(temperature) AND temperature NOT BETWEEN -50 AND 80) AS temperature_range,
        count(*) FILTER (NOT isnan(humidity) AND humidity NOT BETWEEN 0 AND 100) AS humidity_range,
        count(*) FILTER (
            coalesce(lower(trim(status, ' ')), '') NOT IN ('ok', 'warn', 'error', 'maintenance')
        ) AS bad_status,
        count(*) - count(DISTINCT reading_id) AS repeated_row
    FROM sensor_readings AS r
    LEFT JOIN sensors ON sensors.sensor_id = r.sensor_id
)
SELECT rule_name, n_failed, n_rows, n_failed / nullif(n_rows, 0) AS failed_fraction
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME rule_name VALUE n_failed)
