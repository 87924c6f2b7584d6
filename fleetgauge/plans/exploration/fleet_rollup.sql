SELECT
    CASE grouping(district, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'district' ELSE 'fleet' END AS grain,
    district,
    site_id,
    count(*) AS n,
    count(DISTINCT sensor_id) AS n_sensors,
    avg(real_temperature) AS avg_temperature,
    min(real_temperature) AS min_temperature,
    max(real_temperature) AS max_temperature
FROM ${unique_readings}
LEFT JOIN sensors USING (sensor_id)
LEFT JOIN sites USING (site_id)
GROUP BY ROLLUP (district, site_id)
