SELECT reading_id, sensor_id, event_ts, sensors.model, temperature, humidity
FROM ${unique_readings}
LEFT JOIN sensors USING (sensor_id)
LEFT JOIN sensor_models AS limits ON limits.model = sensors.model
WHERE isfinite(temperature) AND isfinite(humidity) AND CASE
    WHEN limits.model IS NULL THEN real_temperature IS NOT NULL AND real_humidity IS NOT NULL
    ELSE temperature BETWEEN coalesce(min_temperature, temperature) AND coalesce(max_temperature, temperature)
        AND humidity BETWEEN coalesce(min_humidity, humidity) AND coalesce(max_humidity, humidity)
END
