SELECT *
FROM ${kept_lines} AS logged
ANTI JOIN sensor_readings AS archived
    ON archived.sensor_id = logged.sensor_id
    AND date_trunc('hour', archived.event_ts) = date_trunc('hour', logged.event_ts)
