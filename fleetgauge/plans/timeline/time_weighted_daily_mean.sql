WITH held AS (
    SELECT
        sensor_id, temperature, event_ts,
        least(lead(event_ts) OVER by_time, event_ts + INTERVAL 2 HOUR) AS until_ts
    FROM ${timed_temperatures}
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id)
), parts AS (
    SELECT
        sensor_id, temperature, event_date,
        epoch_us(least(until_ts, event_date + INTERVAL 1 DAY))
            - epoch_us(greatest(event_ts, event_date::TIMESTAMP)) AS micros
    FROM (SELECT *, unnest([event_ts::DATE, event_ts::DATE + 1]) AS event_date FROM held)
)
SELECT
    sensor_id, event_date,
    sum(micros) / 1e6 AS covered_seconds,
    sum(temperature * micros) / sum(micros) AS weighted_temperature
FROM parts
WHERE micros > 0
GROUP BY ALL
