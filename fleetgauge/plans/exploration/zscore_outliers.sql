SELECT
    reading_id, sensor_id, event_ts, temperature,
    (temperature - avg(temperature) OVER own) / stddev_samp(temperature) OVER own AS z
FROM ${unique_readings}
WHERE sensor_id IS NOT NULL AND real_temperature IS NOT NULL
WINDOW own AS (PARTITION BY sensor_id)
QUALIFY min(temperature) OVER own < max(temperature) OVER own AND abs(z) > 3 + 1e-9
