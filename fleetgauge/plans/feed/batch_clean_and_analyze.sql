SELECT
    event_ts::DATE AS event_date,
    metric,
    count(value) AS n,
    count(*) - count(value) AS n_null,
    avg(value) AS mean_value,
    stddev_samp(value) AS sd,
    min(value) AS min_value,
    median(value) AS median_value,
    max(value) AS max_value
FROM ${kept_lines} UNPIVOT INCLUDE NULLS (value FOR metric IN (temperature, humidity))
GROUP BY ALL
