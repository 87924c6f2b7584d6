"""Time series cleaning jobs: forward filling, calibration, resampling and despiking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.readings import has_sensor_and_time, real_temperature
from fleetgauge.operators import timeline
from fleetgauge.operators.series import Series
from fleetgauge.plans.cleaning.rows import deduplicate_readings
from fleetgauge.plans.fleet import TIME_ORDER, Fleet, sensor_series

# Beyond this gap, one temperature reading is no longer predictive of the next.
MAX_INTERPOLATION_GAP = timedelta(hours=3)

SPIKE_THRESHOLD_DEGREES = 10.0


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or invalid temperatures with the sensor's last valid value, for up to three hours."""
    readings = Fleet(spark, data_dir).readings.filter(has_sensor_and_time())
    df = readings.select(
        "reading_id", "sensor_id", "event_ts", real_temperature().alias("temperature")
    )
    return timeline.forward_fill(
        sensor_series(df), "temperature", MAX_INTERPOLATION_GAP
    )


def apply_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each valid temperature using the sensor's calibration in effect at the time of measurement."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.timed_temperatures()
    calibrated = calibrate(
        readings.distinct(), fleet.table("calibrations"), like=readings
    )
    return calibrated.select(
        "reading_id", "sensor_id", "event_ts", "calibration_id", "calibrated"
    )


def calibrate(
    readings: DataFrame, calibrations: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``calibration_id`` and ``calibrated`` to deduplicated readings. Unmatched readings keep their raw value."""
    valid_calibrations = calibrations.filter(
        is_finite(F.col("gain")) & is_finite(F.col("bias"))
    )
    joined = timeline.as_of_join(
        readings,
        valid_calibrations,
        ["sensor_id"],
        TIME_ORDER,
        ("valid_from", "calibration_id"),
        like,
    )
    calibrated = F.coalesce(
        F.col("temperature") * F.col("gain") + F.col("bias"), "temperature"
    )
    return joined.select(
        *readings.columns, "calibration_id", calibrated.alias("calibrated")
    )


def resample_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature hourly, interpolating linearly across gaps of up to three hours."""
    readings = Fleet(spark, data_dir).timed_temperatures("received_ts")
    points = deduplicate_readings(readings).select(
        "sensor_id", "event_ts", "temperature"
    )
    series = Series.of(points, ["sensor_id"], ["event_ts"], like=readings)
    return timeline.resample_hourly(series, "temperature", MAX_INTERPOLATION_GAP)


def despike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace temperatures more than ten degrees from the centered five-reading median with that median."""
    series = sensor_series(Fleet(spark, data_dir).timed_temperatures())
    despiked = timeline.despike(
        series, "temperature", reach=2, max_jump=SPIKE_THRESHOLD_DEGREES
    )
    return despiked.select(
        "reading_id", "sensor_id", "event_ts", "is_spike", "temperature"
    )
