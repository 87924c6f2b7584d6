SELECT reading_id, r.sensor_id, event_ts, calibration_id, coalesce(temperature * gain + bias, temperature) AS calibrated
FROM ${timed_temperatures} AS r
ASOF LEFT JOIN ${usable_calibrations} AS c ON r.sensor_id = c.sensor_id AND r.event_ts >= c.valid_from
