SELECT DISTINCT inspection_id, reading_id, sensor_id, inspected_ts, faulty, event_ts, temperature
FROM inspections
JOIN ${on_time_rows} USING (sensor_id)
WHERE event_ts BETWEEN inspected_ts - INTERVAL 2 HOUR AND inspected_ts
