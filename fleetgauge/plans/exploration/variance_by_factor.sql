WITH pairs AS (
    SELECT *
    FROM unnest(['temperature', 'humidity']) AS metrics (metric),
        unnest(['sensor', 'site', 'model', 'district', 'hour']) AS factors (factor)
), leveled AS (
    SELECT
        metric,
        factor,
        CASE metric WHEN 'temperature' THEN real_temperature ELSE real_humidity END AS value,
        CASE factor
            WHEN 'sensor' THEN sensor_id::VARCHAR
            WHEN 'site' THEN site_id::VARCHAR
            WHEN 'model' THEN model
            WHEN 'district' THEN district
            ELSE hour(event_ts)::VARCHAR
        END AS level
    FROM ${unique_readings}
    LEFT JOIN sensors USING (sensor_id)
    LEFT JOIN sites USING (site_id), pairs
), centred AS (
    SELECT
        *,
        avg(value) OVER (PARTITION BY metric, factor) AS overall,
        avg(value) OVER own AS mean,
        value > min(value) OVER own AS varies
    FROM leveled
    WHERE value IS NOT NULL AND level IS NOT NULL
    WINDOW own AS (PARTITION BY metric, factor, level)
), squares AS (
    SELECT
        metric,
        factor,
        count(value) AS n,
        count(DISTINCT level) AS n_levels,
        sum((mean - overall) ^ 2) AS explained,
        CASE WHEN n_levels > 1 AND bool_or(varies) THEN sum((value - mean) ^ 2) END AS rest
    FROM pairs
    LEFT JOIN centred USING (metric, factor)
    GROUP BY metric, factor
)
SELECT
    metric,
    factor,
    n,
    n_levels,
    explained / (explained + rest) AS eta_squared,
    (explained / (n_levels - 1)) / (rest / (n - n_levels)) AS f_statistic
FROM squares
