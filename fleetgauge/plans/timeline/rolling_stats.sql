SELECT
    reading_id, sensor_id, event_ts,
    avg(temperature) OVER five AS avg_last5,
    min(temperature) OVER five AS min_last5,
    max(temperature) OVER five AS max_last5,
    count(*) OVER three_hours AS n_3h,
    avg(temperature) OVER three_hours AS avg_3h
FROM ${timed_temperatures}
WINDOW
    five AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id ROWS 4 PRECEDING),
    three_hours AS (PARTITION BY sensor_id ORDER BY event_ts RANGE INTERVAL 3 HOUR PRECEDING)
