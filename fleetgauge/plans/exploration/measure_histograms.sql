WITH used AS ${real_climate_values},
ranges AS (
    SELECT metric, min(value) AS lo, max(value) AS hi FROM used GROUP BY metric
), counts AS (
    SELECT
        metric,
        CASE WHEN hi = lo THEN 0 ELSE least(19, floor((value - lo) / (hi - lo) * 20))::INT END AS bin,
        count(*) AS n
    FROM used
    JOIN ranges USING (metric)
    GROUP BY ALL
)
SELECT
    metric, bin,
    lo + (hi - lo) * bin / 20 AS bin_low,
    lo + (hi - lo) * (bin + 1) / 20 AS bin_high,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges)
LEFT JOIN counts USING (metric, bin)
