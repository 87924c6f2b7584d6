WITH complete AS (
    SELECT reading_id, temperature, humidity, pressure
    FROM ${unique_readings}
    WHERE isfinite(temperature) AND isfinite(humidity) AND isfinite(pressure)
), ranked AS (
    SELECT
        reading_id,
        metric,
        rank() OVER (PARTITION BY metric ORDER BY value) + (count(*) OVER (PARTITION BY metric, value) - 1) / 2 AS place
    FROM complete UNPIVOT (value FOR metric IN (temperature, humidity, pressure))
), points AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.place AS x, b.place AS y
    FROM ranked AS a
    JOIN ranked AS b USING (reading_id)
)
SELECT metric_a, metric_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM (
    VALUES ('humidity', 'pressure'), ('humidity', 'temperature'), ('pressure', 'temperature')
) AS pairs (metric_a, metric_b)
LEFT JOIN points USING (metric_a, metric_b)
GROUP BY metric_a, metric_b
