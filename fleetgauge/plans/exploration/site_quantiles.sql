SELECT
    site_id,
    count(*) AS n,
    quantile_cont(temperature, 0.01) AS p01,
    quantile_cont(temperature, 0.05) AS p05,
    quantile_cont(temperature, 0.25) AS p25,
    quantile_cont(temperature, 0.50) AS p50,
    quantile_cont(temperature, 0.75) AS p75,
    quantile_cont(temperature, 0.95) AS p95,
    quantile_cont(temperature, 0.99) AS p99
FROM ${unique_readings}
LEFT JOIN sensors USING (sensor_id)
WHERE real_temperature IS NOT NULL
GROUP BY site_id
