WITH RECURSIVE used AS (
    SELECT sensor_id, temperature FROM ${unique_readings} WHERE sensor_id IS NOT NULL AND isfinite(temperature)
), passes AS (
    SELECT sensor_id, 0 AS rounds, count(*) AS n_total, list(temperature) AS kept FROM used GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, rounds + 1, n_total, [value FOR value IN kept IF abs(value - mean) <= 3 * sd + 1e-9] AS inside
    FROM (SELECT *, list_avg(kept) AS mean, coalesce(list_stddev_samp(kept), 0) AS sd FROM passes)
    WHERE len(inside) < len(kept)
)
SELECT
    sensor_id,
    len(kept) AS n_kept,
    n_total - len(kept) AS n_removed,
    rounds,
    list_avg(kept) AS avg_temperature,
    list_stddev_samp(kept) AS sd,
    list_min(kept) AS min_temperature,
    list_max(kept) AS max_temperature
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id)
