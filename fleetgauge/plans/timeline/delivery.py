"""Sensor delivery metrics: gaps, missing hours, health and out-of-order arrivals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.readings import (
    has_sensor,
    is_from_future,
    is_late,
    nominal_interval,
    normalized_status,
    real_temperature,
)
from fleetgauge.functions.times import (
    HOUR,
    from_epoch,
    to_epoch_hours,
    seconds_between,
    time_literal,
)
from fleetgauge.operators import timeline
from fleetgauge.operators.distributions import exact_quantiles
from fleetgauge.operators.profiling import rule_failures
from fleetgauge.operators.series import Series, greatest
from fleetgauge.plans.fleet import Fleet, sensor_series
from fleetgauge.workspace import materialize_if_large, materialize

REPORT_START = datetime(2025, 3, 24)
REPORT_LENGTH = timedelta(days=10)

LATENCY_THRESHOLDS_MINUTES = (1, 5, 10, 30, 60, 6 * 60, 24 * 60, 7 * 24 * 60)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps between each sensor's readings, flagging those over twice the nominal interval as ``overdue``."""
    fleet = Fleet(spark, data_dir)
    gaps = timeline.gaps(
        sensor_series(
            fleet.readings.select("reading_id", "sensor_id", "event_ts").dropna()
        )
    )
    is_overdue = F.col("gap_seconds") > 2 * nominal_interval()
    return fleet.with_sensor(gaps, "interval_s").select(
        *gaps.columns, is_overdue.alias("overdue")
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which the feed was active but an installed sensor has no readings."""
    fleet = Fleet(spark, data_dir)
    feed_hours = fleet.readings.select(
        to_epoch_hours(F.col("received_ts")).alias("hour")
    )
    observed_hours = fleet.readings.select(
        "sensor_id", to_epoch_hours(F.col("event_ts")).alias("hour")
    )
    return (
        timeline.find_missing_steps(
            fleet.sensors("installed_on"),
            observed_hours,
            feed_hours,
            "sensor_id",
            "hour",
        )
        .withColumn("hour_start", from_epoch(F.col("hour"), HOUR))
        .filter(
            F.isnull("installed_on")
            | (F.to_date("hour_start") >= F.col("installed_on"))
        )
        .select("sensor_id", "hour_start")
    )


def sensor_health_scorecard(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPORT_START,
    duration: timedelta = REPORT_LENGTH,
) -> DataFrame:
    """Report invalid values, errors, lateness and availability per registered sensor, even those with no readings.

    Availability is the fraction of the sensor's reporting intervals with a reading, over ``duration`` from ``start``.
    """
    fleet = Fleet(spark, data_dir)
    elapsed = F.col("event_ts") - time_literal(start)
    in_period = (elapsed >= F.lit(timedelta(0))) & (elapsed < F.lit(duration))
    fault_conditions = {
        "bad": real_temperature().isNull(),
        "error": normalized_status() == "error",
        "late": is_late(),
    }
    readings = fleet.unique_readings(
        "sensor_id",
        "received_ts",
        F.when(in_period, elapsed.cast("bigint")).alias("second"),
        *(condition.alias(name) for name, condition in fault_conditions.items()),
        where=has_sensor(),
    )
    sensor_stats = (
        fleet.with_sensor(readings, "interval_s")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n"),
            F.max("received_ts").alias("last_received_ts"),
            *(
                (F.count_if(name) / F.count("*")).alias(f"{name}_fraction")
                for name in fault_conditions
            ),
            F.count_distinct(F.floor(F.col("second") / nominal_interval())).alias(
                "filled_slots"
            ),
        )
    )
    expected_slots = F.ceil(duration.total_seconds() / nominal_interval())
    return (
        fleet.sensors("interval_s")
        .join(
            materialize_if_large(sensor_stats, fleet.readings.count()),
            "sensor_id",
            "left",
        )
        .fillna(0, ["n", "filled_slots"])
        .withColumn("availability", F.col("filled_slots") / expected_slots)
        .drop("interval_s", "filled_slots")
    )


def arrival_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays and out-of-order arrivals per sensor, to help choose a watermark delay."""
    valid_readings = Fleet(spark, data_dir).readings.filter(
        has_sensor() & ~is_from_future()
    )
    arrivals = materialize(
        valid_readings.select(
            "reading_id", "sensor_id", "event_ts", "received_ts"
        ).distinct()
    )
    event_ts = F.col("event_ts")
    max_event_ts = F.col("newest")
    out_of_order_stats = (
        Series.of(
            arrivals, ["sensor_id"], ["received_ts", "reading_id"], is_stored=True
        )
        .running({"newest": greatest(event_ts)})
        .to_frame()
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(event_ts < max_event_ts).alias("n_out_of_order"),
            F.max(seconds_between(event_ts, max_event_ts)).alias("max_behind_seconds"),
        )
    )
    delays = arrivals.withColumn(
        "delay", seconds_between(event_ts, F.col("received_ts"))
    )
    quantiles = {"median_delay_seconds": 0.5, "max_delay_seconds": 1.0}
    return out_of_order_stats.join(
        exact_quantiles(delays, ["sensor_id"], "delay", quantiles).drop("n"),
        "sensor_id",
    )


def waiting_time_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late readings that could be dropped at each watermark delay, from one minute to one week."""
    delays = Fleet(spark, data_dir).unique_readings(
        (F.col("received_ts") - F.col("event_ts")).alias("delay"),
        where=~is_from_future(),
    )
    late_counts = {
        str(threshold): F.count_if(F.col("delay") > F.lit(timedelta(minutes=threshold)))
        for threshold in LATENCY_THRESHOLDS_MINUTES
    }
    return rule_failures(delays, late_counts).select(
        F.col("rule_name").cast("int").alias("wait_minutes"),
        F.col("n_failed").alias("n_later"),
        F.col("n_rows").alias("n"),
        F.col("failed_fraction").alias("later_fraction"),
    )
