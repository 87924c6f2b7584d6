"""Summary statistics by sensor, location and time.

Readings are pre-aggregated per sensor before joining the registry, to avoid join skew from high-volume sensors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite_or_null, sample_stddev
from fleetgauge.functions.readings import (
    has_valid_temperature,
    real_humidity,
    real_temperature,
    temperature_stats,
)
from fleetgauge.functions.times import HOUR, hour_start, to_local_time
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.profiling import top_per_group, weekly_profile
from fleetgauge.plans.cleaning.repairs import calibrate
from fleetgauge.plans.cleaning.rows import deduplicate_readings
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import store_result
from fleetgauge.workspace import materialize_if_large, new_run_dir


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics per sensor, plus one for readings without a sensor ID."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.unique_readings("sensor_id", "event_ts", "temperature", "rainfall")
    summary = readings.groupBy("sensor_id").agg(
        F.count("*").alias("n"),
        F.count(real_temperature()).alias("n_temperature"),
        F.count_distinct(real_temperature()).alias("n_distinct"),
        *temperature_stats("avg", "min", "max"),
        sample_stddev(real_temperature()).alias("sd"),
        F.sum(finite_or_null(F.col("rainfall"))).alias("rainfall_sum"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return materialize_if_large(summary, fleet.readings.count())


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly reading counts, sensor counts and mean temperature per district, with the previous hour's mean."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.unique_readings(
        "sensor_id", "event_ts", "temperature", where=F.col("event_ts").isNotNull()
    )
    sensor_hours = readings.groupBy(
        "sensor_id", hour_start(F.col("event_ts")).alias("hour_start")
    ).agg(*_sensor_aggregates())
    with_district = sensor_hours.join(
        fleet.sensor_sites("district"), "sensor_id", "left"
    )
    window = Window.partitionBy("district").orderBy("hour_start")
    is_consecutive_hour = F.col("hour_start") - F.lag("hour_start").over(
        window
    ) == F.lit(HOUR)
    return (
        with_district.groupBy("district", "hour_start")
        .agg(*_rollup_aggregates())
        .withColumn(
            "previous_avg",
            F.when(is_consecutive_hour, F.lag("avg_temperature").over(window)),
        )
        .drop("min_temperature", "max_temperature")
    )


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile weekly seasonality with reading counts and means for each of the 168 hours of the week."""
    readings = Fleet(spark, data_dir).unique_readings(
        "event_ts", "temperature", "humidity"
    )
    return weekly_profile(
        readings,
        "event_ts",
        [*temperature_stats("avg"), F.avg(real_humidity()).alias("avg_humidity")],
    )


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings to site, district and fleet totals. ``grain`` identifies the aggregation level."""
    fleet = Fleet(spark, data_dir)
    per_sensor = (
        fleet.unique_readings("sensor_id", "temperature")
        .groupBy("sensor_id")
        .agg(*_sensor_aggregates())
    )
    with_site = per_sensor.join(
        fleet.sensor_sites("site_id", "district"), "sensor_id", "left"
    )
    grain = F.when(F.grouping("site_id") == 0, "site").otherwise("district")
    grouped = with_site.groupingSets(
        [["district", "site_id"], ["district"]], "district", "site_id"
    )
    # Compute the fleet total separately, since a grouping set would omit it for empty input.
    fleet_total = per_sensor.agg(F.lit("fleet").alias("grain"), *_rollup_aggregates())
    totals = grouped.agg(grain.alias("grain"), *_rollup_aggregates()).unionByName(
        fleet_total, allowMissingColumns=True
    )
    return totals.select("grain", *totals.drop("grain").columns)


def hottest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sensors by peak temperature per district and day, with the time each first peaked."""
    fleet = Fleet(spark, data_dir)
    peak_sort_key = F.struct(
        (-F.col("temperature")).alias("coolness"), "event_ts", "temperature"
    )
    peaks = (
        fleet.timed_temperatures()
        .groupBy("sensor_id", F.to_date("event_ts").alias("event_date"))
        .agg(F.min(peak_sort_key).alias("peak"))
        .withColumns(
            {
                "peak_temperature": F.col("peak.temperature"),
                "peak_ts": F.col("peak.event_ts"),
            }
        )
        .join(
            fleet.sensor_sites("district").filter(F.col("district").isNotNull()),
            "sensor_id",
        )
    )
    ranked = top_per_group(
        peaks,
        ["district", "event_date"],
        [F.desc("peak_temperature"), F.asc("sensor_id")],
        k=3,
    )
    return ranked.select(
        "district", "event_date", "place", "sensor_id", "peak_temperature", "peak_ts"
    )


def site_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and calibrate the readings, then write statistics per site and local date."""
    return run_site_daily_report(
        Fleet(spark, data_dir), new_run_dir(spark, "site-daily-report")
    )


def run_site_daily_report(fleet: Fleet, output: str) -> DataFrame:
    """Overwrite ``<output>/report``. Site means average the per-sensor means, so all sensors are weighted equally."""
    raw = fleet.readings.select(
        "reading_id", "sensor_id", "event_ts", "received_ts", "temperature"
    )
    readings = (
        deduplicate_readings(raw)
        .filter(has_valid_temperature())
        .drop("received_ts", "n_dropped")
    )
    calibrated = calibrate(
        readings, fleet.table("calibrations"), like=fleet.timed_temperatures()
    )
    sites = fleet.sensor_sites("site_id", "time_zone", how="inner")
    with_site = skew_aware_join(
        calibrated, sites, ["sensor_id"], "inner", traffic=fleet.traffic
    )
    local_date = F.to_date(
        to_local_time(F.col("event_ts"), F.coalesce("time_zone", F.lit("UTC")))
    )
    sensor_days = with_site.groupBy(
        "site_id", local_date.alias("local_date"), "sensor_id"
    ).agg(
        F.count("*").alias("n"),
        F.min("calibrated").alias("least"),
        F.max("calibrated").alias("greatest"),
        F.avg("calibrated").alias("mean"),
    )
    site_days = sensor_days.groupBy("site_id", "local_date").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_sensors"),
        F.min("least").alias("min_temperature"),
        F.max("greatest").alias("max_temperature"),
        F.avg("mean").alias("avg_temperature"),
    )
    with_site_name = site_days.join(
        fleet.table("sites").select("site_id", "site_name"), "site_id"
    )
    report = with_site_name.select(
        "site_id", "local_date", "site_name", *site_days.columns[2:]
    )
    return store_result(report, f"{output}/report", partition_by=["local_date"])


def _sensor_aggregates() -> list[Column]:
    return [F.count("*").alias("n"), *temperature_stats("count", "sum", "min", "max")]


def _rollup_aggregates() -> list[Column]:
    """Return expressions that roll up :func:`_sensor_aggregates` rows. Assumes one row per sensor in each group."""
    return [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.count("sensor_id").alias("n_sensors"),
        F.try_divide(F.sum("sum_temperature"), F.sum("count_temperature")).alias(
            "avg_temperature"
        ),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    ]
