"""Column expressions for sensor readings: range validation, status normalization and lateness checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import Bounds, is_finite

# Sensors report errors as out-of-range sentinel values, such as -999 or 85 degrees.
VALID_TEMPERATURE_RANGE = Bounds(-50.0, 80.0)
VALID_HUMIDITY_RANGE = Bounds(0.0, 100.0)

# Valid temperatures outside this range trigger alerts.
ALLOWED_BAND = Bounds(5.0, 35.0)

# A reading is late if the delay between its event time and arrival exceeds this threshold.
ALLOWED_DELAY = timedelta(minutes=10)

MEASURES = ("temperature", "humidity", "pressure", "rainfall", "battery", "rssi")
STATUSES = ("ok", "warn", "error", "maintenance")


def has_valid_temperature() -> Column:
    return VALID_TEMPERATURE_RANGE.contain(F.col("temperature"))


def has_valid_humidity() -> Column:
    return VALID_HUMIDITY_RANGE.contain(F.col("humidity"))


def has_valid_pressure() -> Column:
    return is_finite(F.col("pressure")) & (F.col("pressure") > 0)


def has_sensor() -> Column:
    return F.col("sensor_id").isNotNull()


def has_sensor_and_time() -> Column:
    return has_sensor() & F.col("event_ts").isNotNull()


def real_temperature() -> Column:
    return VALID_TEMPERATURE_RANGE.keep(F.col("temperature"))


def real_humidity() -> Column:
    return VALID_HUMIDITY_RANGE.keep(F.col("humidity"))


def temperature_stats(*agg_names: str) -> list[Column]:
    """Build the named aggregates, such as ``avg``, over valid temperatures, each aliased ``<name>_temperature``."""
    return [
        F.call_function(name, real_temperature()).alias(f"{name}_temperature")
        for name in agg_names
    ]


def normalized_status() -> Column:
    """Return the status, trimmed and lowercased."""
    return F.lower(F.trim("status"))


def nominal_interval() -> Column:
    """Return the sensor's ``interval_s`` if it is positive, otherwise null."""
    return F.when(F.col("interval_s") > 0, F.col("interval_s").cast("bigint"))


def is_late() -> Column:
    return F.col("received_ts") - F.col("event_ts") > F.lit(ALLOWED_DELAY)


def is_from_future() -> Column:
    return F.col("event_ts") > F.col("received_ts")


def is_on_time() -> Column:
    return ~is_from_future() & ~is_late()


def punctuality() -> Column:
    """Classify a reading as ``no_time``, ``future``, ``late`` or ``on_time``. The result is never null."""
    return (
        F.when(F.col("event_ts").isNull(), "no_time")
        .when(is_from_future(), "future")
        .when(is_late(), "late")
        .otherwise("on_time")
    )
