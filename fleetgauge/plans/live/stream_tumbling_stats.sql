WITH counted AS (FROM ${on_time_rows} WHERE sensor_id IS NOT NULL)
SELECT
    sensor_id,
    date_trunc('hour', event_ts) AS window_start,
    date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS n,
    avg(real_temperature) AS avg_temperature,
    min(real_temperature) AS min_temperature,
    max(real_temperature) AS max_temperature
FROM counted
WHERE window_end <= (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM counted)
GROUP BY ALL
