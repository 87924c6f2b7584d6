SELECT
    received_ts::DATE AS received_date,
    CASE WHEN rank() OVER (ORDER BY received_ts::DATE DESC) <= 3 THEN 'raw' ELSE 'hourly' END AS tier,
    CASE tier
        WHEN 'raw' THEN count(*)
        ELSE count(DISTINCT row(sensor_id, date_trunc('hour', event_ts)))
    END AS stored_rows,
    count(*) AS n_readings,
    avg(real_temperature) AS avg_temperature,
    min(real_temperature) AS min_temperature,
    max(real_temperature) AS max_temperature
FROM ${unique_readings}
GROUP BY received_ts::DATE
