SELECT
    concat_ws(
        ',',
        CASE WHEN isfinite(temperature) IS NOT TRUE THEN 'temperature' END,
        CASE WHEN isfinite(humidity) IS NOT TRUE THEN 'humidity' END,
        CASE WHEN isfinite(pressure) IS NOT TRUE THEN 'pressure' END,
        CASE WHEN isfinite(rainfall) IS NOT TRUE THEN 'rainfall' END,
        CASE WHEN battery IS NULL THEN 'battery' END,
        CASE WHEN rssi IS NULL THEN 'rssi' END
    ) AS missing,
    count(*) AS n
FROM ${unique_readings}
GROUP BY ALL
