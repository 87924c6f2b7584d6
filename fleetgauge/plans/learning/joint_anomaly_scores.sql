WITH fitted AS (
    SELECT
        reading_id, sensor_id, temperature, humidity,
        temperature - avg(temperature) OVER own AS dt,
        humidity - avg(humidity) OVER own AS dh,
        var_samp(temperature) OVER own + 0.01 AS tt,
        var_samp(humidity) OVER own + 0.01 AS hh,
        covar_samp(temperature, humidity) OVER own AS th
    FROM ${unique_readings}
    WHERE sensor_id IS NOT NULL AND real_temperature IS NOT NULL AND real_humidity IS NOT NULL
    WINDOW own AS (PARTITION BY sensor_id)
    QUALIFY count(*) OVER own >= 30
)
SELECT
    reading_id, sensor_id, temperature, humidity,
    (hh * dt * dt - 2 * th * dt * dh + tt * dh * dh) / (tt * hh - th * th) AS score
FROM fitted
WHERE score > 13.8
