WITH banded AS (
    SELECT *, CASE WHEN temperature > 35 THEN 'high' WHEN temperature < 5 THEN 'low' ELSE 'normal' END AS band
    FROM ${timed_temperatures}
), marked AS (
    SELECT *, (band = lag(band) OVER by_time AND event_ts <= lag(event_ts) OVER by_time + INTERVAL 3 HOUR) AS continues
    FROM banded
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id)
), labelled AS (
    SELECT
        *,
        last_value(CASE WHEN continues IS NOT TRUE THEN reading_id END IGNORE NULLS)
            OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS first_reading_id
    FROM marked
)
SELECT
    first_reading_id, sensor_id, band,
    min(event_ts) AS start_ts,
    max(event_ts) AS end_ts,
    count(*) AS n,
    CASE WHEN band = 'high' THEN max(temperature) ELSE min(temperature) END AS peak_temperature
FROM labelled
WHERE band <> 'normal'
GROUP BY first_reading_id, sensor_id, band
