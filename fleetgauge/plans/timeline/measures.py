"""Per-sensor time series metrics: rolling and cumulative statistics, alert episodes and flatline detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.readings import (
    ALLOWED_BAND,
    has_sensor,
    has_sensor_and_time,
    is_from_future,
)
from fleetgauge.functions.times import HOUR
from fleetgauge.operators import timeline
from fleetgauge.operators.cleaning import last_per_key
from fleetgauge.operators.series import total
from fleetgauge.plans.fleet import TIME_ORDER, Fleet, sensor_series

MAX_HOLD_DURATION = timedelta(hours=2)
MAX_EPISODE_GAP = timedelta(hours=3)
FLATLINE_READINGS = 6
FLATLINE_DURATION = timedelta(hours=1)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature statistics per sensor over the last five readings and the last three hours."""
    readings = Fleet(spark, data_dir).timed_temperatures()
    stats = timeline.rolling_stats_by_rows(
        sensor_series(readings), "temperature", 5, "last5"
    )
    stats = timeline.rolling_stats_by_time(
        stats, ["sensor_id"], TIME_ORDER, "temperature", 3 * HOUR, "3h", like=readings
    )
    return stats.drop("temperature")


def latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor, ignoring future-dated readings."""
    columns = [
        "sensor_id",
        "reading_id",
        "event_ts",
        "received_ts",
        "temperature",
        "humidity",
        "battery",
        "status",
    ]
    valid_readings = Fleet(spark, data_dir).readings.filter(
        has_sensor() & ~is_from_future()
    )
    return last_per_key(
        valid_readings.select(*columns),
        ["sensor_id"],
        ["event_ts", "received_ts", "reading_id"],
    )


def running_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative rainfall at every reading, overall and since midnight UTC."""
    rainfall = F.col("rainfall")
    valid_readings = Fleet(spark, data_dir).readings.filter(
        has_sensor_and_time() & is_finite(rainfall) & (rainfall >= 0)
    )
    return (
        sensor_series(
            valid_readings.select("reading_id", "sensor_id", "event_ts", "rainfall")
        )
        .with_columns({"event_date": F.to_date("event_ts")})
        .running(
            {
                "running_total": total(rainfall),
                "day_total": total(rainfall).per("event_date"),
            }
        )
        .to_frame()
        .drop("rainfall", "event_date")
    )


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily mean temperature, time-weighted to avoid bias from bursts of readings."""
    series = sensor_series(Fleet(spark, data_dir).timed_temperatures())
    daily_means = timeline.time_weighted_daily_mean(
        series, "temperature", MAX_HOLD_DURATION
    )
    return daily_means.withColumnRenamed("weighted_mean", "weighted_temperature")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive readings on the same side of the allowed band into episodes with a start, end and peak."""
    series = sensor_series(Fleet(spark, data_dir).timed_temperatures())
    with_band = series.with_columns({"band": ALLOWED_BAND.side(F.col("temperature"))})
    peak = F.when(F.col("band") == "high", F.max("temperature")).otherwise(
        F.min("temperature")
    )
    episodes = timeline.find_runs(
        with_band, "band", [peak.alias("peak_temperature")], MAX_EPISODE_GAP
    )
    return episodes.select(
        F.col("first_id").alias("first_reading_id"),
        "sensor_id",
        "band",
        "start_ts",
        "end_ts",
        "n",
        "peak_temperature",
    )


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: six or more consecutive identical temperatures spanning at least one hour."""
    series = sensor_series(Fleet(spark, data_dir).timed_temperatures())
    runs = timeline.find_runs(series, "temperature", min_rows=FLATLINE_READINGS)
    return runs.filter(
        F.col("end_ts") - F.col("start_ts") >= F.lit(FLATLINE_DURATION)
    ).select(
        F.col("first_id").alias("first_reading_id"),
        "sensor_id",
        "temperature",
        "start_ts",
        "end_ts",
        "n",
        "ongoing",
    )
