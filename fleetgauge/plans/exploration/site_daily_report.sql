WITH corrected AS (
    SELECT r.sensor_id, event_ts, coalesce(temperature * gain + bias, temperature) AS calibrated
    FROM ${drop_duplicate_readings} AS r
    ASOF LEFT JOIN ${usable_calibrations} AS c ON r.sensor_id = c.sensor_id AND r.event_ts >= c.valid_from
    WHERE temperature BETWEEN -50 AND 80
), sensor_days AS (
    SELECT
        site_id, site_name, sensor_id,
        timezone(coalesce(time_zone, 'UTC'), timezone('UTC', event_ts))::DATE AS local_date,
        count(*) AS n, min(calibrated) AS low, max(calibrated) AS high, avg(calibrated) AS mean
    FROM corrected
    JOIN sensors USING (sensor_id)
    JOIN ${zoned_sites} USING (site_id)
    GROUP BY ALL
)
SELECT
    site_id, local_date, site_name,
    sum(n)::BIGINT AS n,
    count(*) AS n_sensors,
    min(low) AS min_temperature,
    max(high) AS max_temperature,
    avg(mean) AS avg_temperature
FROM sensor_days
GROUP BY ALL
