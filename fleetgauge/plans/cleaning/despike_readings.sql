WITH judged AS (
    SELECT
        *,
        median(temperature) OVER five AS local_median,
        count(*) OVER five = 5 AND abs(temperature - median(temperature) OVER five) > 10 + 1e-9 AS is_spike
    FROM ${timed_temperatures}
    WINDOW five AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT
    reading_id, sensor_id, event_ts, is_spike,
    CASE WHEN is_spike THEN local_median ELSE temperature END AS temperature
FROM judged
