SELECT
    msg_partition, msg_offset, reading_id, sensor_id, event_ts, temperature,
    CASE WHEN temperature < 5 THEN 'low' ELSE 'high' END AS band
FROM ${valid_messages}
LEFT JOIN sensors USING (sensor_id)
LEFT JOIN sensor_models AS limits ON limits.model = sensors.model
WHERE temperature NOT BETWEEN 5 AND 35 AND CASE
    WHEN limits.model IS NULL THEN temperature BETWEEN -50 AND 80
    ELSE temperature BETWEEN coalesce(min_temperature, temperature) AND coalesce(max_temperature, temperature)
END
