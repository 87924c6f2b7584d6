SELECT
    wait_minutes,
    count(*) FILTER (received_ts > event_ts + to_minutes(wait_minutes)) AS n_later,
    count(reading_id) AS n,
    n_later / nullif(n, 0) AS later_fraction
FROM (SELECT unnest([1, 5, 10, 30, 60, 360, 1440, 10080]) AS wait_minutes)
LEFT JOIN ${unique_readings} ON event_ts <= received_ts
GROUP BY wait_minutes
