-- The complete calibrations; of those that start together, the one with the greatest id.
SELECT *
FROM calibrations
WHERE valid_from IS NOT NULL AND isfinite(gain) AND isfinite(bias)
QUALIFY calibration_id = max(calibration_id) OVER (PARTITION BY sensor_id, valid_from)
