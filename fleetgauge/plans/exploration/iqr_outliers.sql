WITH fenced AS (
    SELECT
        reading_id, sensor_id, temperature,
        quantile_cont(temperature, 0.25) OVER (PARTITION BY sensor_id) AS q1,
        quantile_cont(temperature, 0.75) OVER (PARTITION BY sensor_id) AS q3
    FROM ${unique_readings}
    WHERE sensor_id IS NOT NULL AND isfinite(temperature)
)
SELECT *, CASE WHEN temperature < q1 THEN 'low' ELSE 'high' END AS side
FROM fenced
WHERE temperature NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
