-- The mean temperature per clock hour of each sensor that has a site.
SELECT site_id, sensor_id, date_trunc('hour', event_ts) AS hour_start, avg(temperature) AS temperature
FROM ${timed_temperatures}
JOIN sensors USING (sensor_id)
WHERE site_id IS NOT NULL
GROUP BY ALL
