WITH deviations AS (
    SELECT sensor_id, site_id, hour_start, temperature - median(temperature) OVER peers AS deviation
    FROM ${hourly_means_by_site}
    WINDOW peers AS (PARTITION BY site_id, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT
    sensor_id, site_id,
    count(*) AS n_hours,
    avg(deviation) AS mean_deviation,
    regr_slope(deviation, epoch(hour_start) / 86400) AS drift_per_day
FROM deviations
GROUP BY ALL
HAVING n_hours >= 24
