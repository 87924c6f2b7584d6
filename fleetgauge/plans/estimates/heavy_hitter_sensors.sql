SELECT sensor_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM sensor_readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
QUALIFY 100 * approx_rows >= n_total
