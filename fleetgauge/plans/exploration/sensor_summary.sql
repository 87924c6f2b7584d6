SELECT
    sensor_id,
    count(*) AS n,
    count(real_temperature) AS n_temperature,
    count(DISTINCT real_temperature) AS n_distinct,
    avg(real_temperature) AS avg_temperature,
    min(real_temperature) AS min_temperature,
    max(real_temperature) AS max_temperature,
    stddev_samp(real_temperature) AS sd,
    sum(rainfall) FILTER (isfinite(rainfall)) AS rainfall_sum,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM ${unique_readings}
GROUP BY sensor_id
