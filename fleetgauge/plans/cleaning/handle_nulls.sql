SELECT
    reading_id,
    sensor_id,
    event_ts,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
    CASE WHEN isfinite(pressure) THEN pressure END AS pressure,
    CASE WHEN isfinite(rainfall) THEN rainfall ELSE 0 END AS rainfall,
    coalesce(status, 'unknown') AS status
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
    AND (isfinite(temperature) OR isfinite(humidity) OR isfinite(pressure))
