SELECT
    sensor_id, event_ts, reading_id, received_ts, temperature, humidity, status,
    count(*) OVER (PARTITION BY sensor_id, event_ts) - 1 AS n_dropped
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY received_ts, reading_id) = 1
