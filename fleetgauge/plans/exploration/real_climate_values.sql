-- One row for each real temperature and each real humidity.
SELECT sensor_id, metric, value
FROM (SELECT sensor_id, real_temperature AS temperature, real_humidity AS humidity FROM ${unique_readings})
UNPIVOT (value FOR metric IN (temperature, humidity))
