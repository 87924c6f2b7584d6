WITH centred AS (
    SELECT model, metric, value, value - avg(value) OVER (PARTITION BY model, metric) AS d
    FROM ${real_climate_values}
    LEFT JOIN sensors USING (sensor_id)
)
SELECT
    model,
    metric,
    count(*) AS n,
    CASE WHEN n >= 3 AND min(value) < max(value) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
    CASE WHEN n >= 3 AND min(value) < max(value) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis
FROM centred
GROUP BY model, metric
