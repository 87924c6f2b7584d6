SELECT
    weekday, event_hour,
    count(reading_id) AS n,
    avg(real_temperature) AS avg_temperature,
    avg(real_humidity) AS avg_humidity
FROM (SELECT weekday::INT AS weekday, unnest(range(24))::INT AS event_hour FROM range(1, 8) AS days (weekday))
LEFT JOIN ${unique_readings} ON weekday = dayofweek(event_ts) + 1 AND event_hour = hour(event_ts)
GROUP BY ALL
