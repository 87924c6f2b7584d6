WITH peaks AS (
    SELECT district, event_ts::DATE AS event_date, sensor_id, temperature AS peak_temperature, event_ts AS peak_ts
    FROM ${timed_temperatures}
    JOIN sensors USING (sensor_id)
    JOIN sites USING (site_id)
    WHERE district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_date ORDER BY temperature DESC, event_ts) = 1
)
SELECT
    district, event_date,
    row_number() OVER (PARTITION BY district, event_date ORDER BY peak_temperature DESC, sensor_id)::INT AS place,
    sensor_id, peak_temperature, peak_ts
FROM peaks
QUALIFY place <= 3
