SELECT sensor_id, reading_id, event_ts, received_ts, temperature, humidity, battery, status
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ts <= received_ts
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, received_ts DESC, reading_id DESC) = 1
