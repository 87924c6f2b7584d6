WITH used AS (
    SELECT model, event_ts::DATE AS event_date, temperature
    FROM ${timed_temperatures}
    LEFT JOIN sensors USING (sensor_id)
), both_days AS (
    SELECT model, event_date, temperature, 1 AS own FROM used
    UNION ALL
    SELECT model, event_date + 1, temperature, 0 FROM used
), steps AS (
    SELECT
        model, event_date,
        sum(own) OVER days::BIGINT AS n,
        sum(1 - own) OVER days::BIGINT AS n_previous,
        sum(own) OVER (days ORDER BY temperature) AS own_through,
        sum(1 - own) OVER (days ORDER BY temperature) AS previous_through
    FROM both_days
    WINDOW days AS (PARTITION BY model, event_date)
)
SELECT model, event_date, n, n_previous, max(abs(own_through / n - previous_through / n_previous)) AS ks_distance
FROM steps
WHERE n > 0 AND n_previous > 0
GROUP BY ALL
