WITH hours AS (
    SELECT
        district,
        date_trunc('hour', event_ts) AS hour_start,
        count(*) AS n,
        count(DISTINCT sensor_id) AS n_sensors,
        avg(real_temperature) AS avg_temperature
    FROM ${unique_readings}
    LEFT JOIN sensors USING (sensor_id)
    LEFT JOIN sites USING (site_id)
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, previous.avg_temperature AS previous_avg
FROM hours AS own
LEFT JOIN hours AS previous
    ON previous.district IS NOT DISTINCT FROM own.district AND previous.hour_start = own.hour_start - INTERVAL 1 HOUR
