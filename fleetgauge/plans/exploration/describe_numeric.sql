WITH finite AS (
    SELECT metric, value
    FROM ${unique_readings} UNPIVOT (value FOR metric IN (temperature, humidity, pressure, rainfall, battery, rssi))
    WHERE isfinite(value)
)
SELECT
    metric,
    count(value) AS n,
    avg(value) AS mean_value,
    stddev_samp(value) AS sd,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT unnest(['temperature', 'humidity', 'pressure', 'rainfall', 'battery', 'rssi']) AS metric)
LEFT JOIN finite USING (metric)
GROUP BY metric
