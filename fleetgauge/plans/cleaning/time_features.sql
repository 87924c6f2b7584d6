SELECT
    reading_id,
    event_ts::DATE AS event_date,
    hour(event_ts)::INT AS event_hour,
    (dayofweek(event_ts) + 1)::INT AS weekday,
    date_trunc('hour', event_ts) AS hour_start,
    timezone(time_zone, timezone('UTC', event_ts)) AS local_ts
FROM ${unique_readings}
LEFT JOIN sensors USING (sensor_id)
LEFT JOIN ${zoned_sites} USING (site_id)
