WITH used AS (
    FROM ${unique_readings} WHERE sensor_id IS NOT NULL AND real_temperature IS NOT NULL
), lines AS (
    SELECT sensor_id, regr_slope(humidity, temperature) AS slope, regr_intercept(humidity, temperature) AS intercept
    FROM used
    WHERE real_humidity IS NOT NULL
    GROUP BY ROLLUP (sensor_id)
    HAVING min(temperature) < max(temperature) AND (sensor_id IS NULL OR count(*) >= 30)
), estimates AS (
    SELECT
        reading_id,
        used.sensor_id,
        CASE WHEN own.sensor_id IS NULL THEN 'fleet' ELSE 'sensor' END AS fit_kind,
        coalesce(own.intercept + own.slope * temperature, fleet.intercept + fleet.slope * temperature) AS estimate
    FROM used
    LEFT JOIN lines AS own ON own.sensor_id = used.sensor_id
    LEFT JOIN lines AS fleet ON fleet.sensor_id IS NULL
    WHERE real_humidity IS NULL
)
SELECT
    reading_id, sensor_id, fit_kind,
    CASE WHEN estimate < 0 THEN 0 WHEN estimate > 100 THEN 100 ELSE estimate END AS imputed_humidity
FROM estimates
