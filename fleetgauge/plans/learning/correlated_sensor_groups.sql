WITH RECURSIVE means AS ${hourly_means_by_site},
links AS (
    SELECT a.sensor_id, b.sensor_id AS other_id
    FROM means AS a
    JOIN means AS b USING (site_id, hour_start)
    WHERE a.sensor_id <> b.sensor_id
    GROUP BY ALL
    HAVING count(*) >= 24
        AND max(a.temperature) - min(a.temperature) >= 1e-6
        AND max(b.temperature) - min(b.temperature) >= 1e-6
        AND corr(a.temperature, b.temperature) >= 0.95
), reached AS (
    SELECT sensor_id, sensor_id AS other_id FROM sensors
    UNION
    SELECT reached.sensor_id, links.other_id FROM reached JOIN links ON links.sensor_id = reached.other_id
)
SELECT
    sensor_id,
    site_id,
    (SELECT count(*) FROM links WHERE links.sensor_id = sensors.sensor_id) AS n_links,
    min(other_id) AS group_id,
    count(*) AS group_size
FROM sensors
JOIN reached USING (sensor_id)
GROUP BY sensor_id, site_id
