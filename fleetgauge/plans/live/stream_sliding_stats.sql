WITH counted AS ${on_time_rows},
windows AS (
    SELECT
        site_id,
        real_temperature,
        time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM counted
    LEFT JOIN sensors USING (sensor_id)
)
SELECT
    site_id,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS n,
    avg(real_temperature) AS avg_temperature,
    max(real_temperature) AS max_temperature
FROM windows
WHERE window_end <= (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM counted)
GROUP BY ALL
