WITH points AS (
    SELECT sensor_id, event_ts, temperature
    FROM ${timed_temperatures}
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY received_ts, reading_id) = 1
), segments AS (
    SELECT *, lead(event_ts) OVER by_time AS next_ts, lead(temperature) OVER by_time AS next_temperature
    FROM points
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_ts)
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', event_ts) + INTERVAL 1 HOUR, next_ts, INTERVAL 1 HOUR)) AS grid_ts
    FROM segments
    WHERE next_ts <= event_ts + INTERVAL 3 HOUR
)
SELECT sensor_id, event_ts AS grid_ts, temperature, false AS interpolated
FROM points
WHERE event_ts = date_trunc('hour', event_ts)
UNION ALL
SELECT
    sensor_id,
    grid_ts,
    temperature + (next_temperature - temperature)
        * (epoch_us(grid_ts) - epoch_us(event_ts)) / (epoch_us(next_ts) - epoch_us(event_ts)),
    true
FROM hours
