WITH series AS (
    SELECT site_id, date_trunc('hour', event_ts) AS hour_start, avg(temperature) AS mean
    FROM ${timed_temperatures}
    JOIN sensors USING (sensor_id)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    site_id,
    date_diff('hour', earlier.hour_start, later.hour_start)::INT AS lag_hours,
    count(*) AS n_pairs,
    CASE WHEN max(later.mean) - min(later.mean) >= 1e-6 AND max(earlier.mean) - min(earlier.mean) >= 1e-6
        THEN corr(later.mean, earlier.mean)
    END AS autocorrelation
FROM series AS later
JOIN series AS earlier USING (site_id)
WHERE lag_hours BETWEEN 1 AND 24
GROUP BY site_id, lag_hours
HAVING n_pairs >= 24
