-- Each reading once, with its plausible temperature and humidity beside the raw ones.
SELECT DISTINCT
    *,
    CASE WHEN temperature BETWEEN -50 AND 80 THEN temperature END AS real_temperature,
    CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS real_humidity
FROM sensor_readings
