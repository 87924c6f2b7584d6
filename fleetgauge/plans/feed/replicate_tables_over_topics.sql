SELECT 'sensors' AS topic, sensor_id::VARCHAR AS msg_key, *
FROM sensors
UNION ALL BY NAME
SELECT
    'sites' AS topic,
    site_id::VARCHAR AS msg_key,
    * REPLACE (CASE WHEN isfinite(elevation) THEN elevation END AS elevation)
FROM sites
UNION ALL BY NAME
SELECT 'inspections' AS topic, inspection_id::VARCHAR AS msg_key, *
FROM inspections
