WITH hours AS (
    SELECT site_id, date_trunc('hour', event_ts) AS hour_start, avg(temperature) AS observed
    FROM ${timed_temperatures}
    JOIN sensors USING (sensor_id)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
), trends AS (
    SELECT
        own.*,
        CASE WHEN count(*) = 25
            THEN sum(other.observed * if(abs(date_diff('hour', own.hour_start, other.hour_start)) = 12, 0.5, 1)) / 24
        END AS trend
    FROM hours AS own
    JOIN hours AS other
        ON other.site_id = own.site_id
        AND other.hour_start BETWEEN own.hour_start - INTERVAL 12 HOUR AND own.hour_start + INTERVAL 12 HOUR
    GROUP BY ALL
), effects AS (
    SELECT site_id, hour(hour_start) AS hour_of_day, avg(observed - trend) AS effect
    FROM trends
    GROUP BY ALL
), cycles AS (
    SELECT *, CASE WHEN count(effect) OVER site = 24 THEN effect - avg(effect) OVER site END AS seasonal
    FROM effects
    WINDOW site AS (PARTITION BY site_id)
)
SELECT trends.*, seasonal, observed - trend - seasonal AS remainder
FROM trends
JOIN cycles ON cycles.site_id = trends.site_id AND hour_of_day = hour(hour_start)
