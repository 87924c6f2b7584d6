SELECT
    model,
    count(*) FILTER (plain = 'ok') AS n_ok,
    count(*) FILTER (plain = 'warn') AS n_warn,
    count(*) FILTER (plain = 'error') AS n_error,
    count(*) FILTER (plain = 'maintenance') AS n_maintenance,
    count(*) FILTER (plain = '') AS n_missing,
    count(*) FILTER (plain NOT IN ('ok', 'warn', 'error', 'maintenance', '')) AS n_other,
    count(*) AS n_total
FROM (SELECT sensor_id, coalesce(lower(trim(status, ' ')), '') AS plain FROM ${unique_readings})
LEFT JOIN sensors USING (sensor_id)
GROUP BY model
