WITH usable AS (
    SELECT reading_id, metric, value
    FROM ${unique_readings} UNPIVOT (value FOR metric IN (temperature, humidity, pressure, rainfall, battery, rssi))
    WHERE isfinite(value) AND CASE metric
        WHEN 'temperature' THEN value BETWEEN -50 AND 80
        WHEN 'humidity' THEN value BETWEEN 0 AND 100
        WHEN 'pressure' THEN value > 0
        ELSE true
    END
), points AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM usable AS a
    JOIN usable AS b USING (reading_id)
), metrics AS (
    SELECT unnest(['temperature', 'humidity', 'pressure', 'rainfall', 'battery', 'rssi']) AS metric
)
SELECT metric_a, metric_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM metrics AS a JOIN metrics AS b ON a.metric < b.metric)
LEFT JOIN points USING (metric_a, metric_b)
GROUP BY metric_a, metric_b
