WITH marked AS (
    SELECT *, temperature = lag(temperature) OVER by_time AS continues, lead(reading_id) OVER by_time IS NULL AS is_last
    FROM ${timed_temperatures}
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id)
), labelled AS (
    SELECT
        *,
        last_value(CASE WHEN continues IS NOT TRUE THEN reading_id END IGNORE NULLS)
            OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS first_reading_id
    FROM marked
)
SELECT
    first_reading_id, sensor_id, temperature,
    min(event_ts) AS start_ts,
    max(event_ts) AS end_ts,
    count(*) AS n,
    bool_or(is_last) AS ongoing
FROM labelled
GROUP BY first_reading_id, sensor_id, temperature
HAVING n >= 6 AND end_ts >= start_ts + INTERVAL 1 HOUR
