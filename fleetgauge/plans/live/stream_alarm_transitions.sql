WITH counted AS (
    SELECT DISTINCT reading_id, sensor_id, event_ts, temperature
    FROM ${on_time_rows}
    WHERE sensor_id IS NOT NULL AND real_temperature IS NOT NULL
), states AS (
    SELECT
        *,
        coalesce(
            last_value(CASE WHEN temperature > 35 THEN 'raised' WHEN temperature < 32 THEN 'cleared' END IGNORE NULLS)
                OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id),
            'cleared'
        ) AS transition
    FROM counted
)
SELECT *
FROM states
QUALIFY transition <> lag(transition, 1, 'cleared') OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id)
    AND event_ts < max(event_ts) OVER () - INTERVAL 10 MINUTE
