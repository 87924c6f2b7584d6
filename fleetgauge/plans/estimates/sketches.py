"""Approximate queries over the archive: cardinalities, percentiles, heavy hitters and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.readings import STATUSES, has_sensor, normalized_status
from fleetgauge.functions.times import seconds_between
from fleetgauge.operators import sketches
from fleetgauge.operators.reshaping import unpivot_metrics
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import store_result
from fleetgauge.workspace import new_run_dir

PERCENTS = (1, 25, 50, 75, 99)
HEAVY_HITTER_SHARE = 0.01
SAMPLE_PER_SENSOR = 20


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the archive."""
    return sketches.column_cardinalities(Fleet(spark, data_dir).readings)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and arrival delay percentiles per sensor model, with at most 0.1% rank error."""
    fleet = Fleet(spark, data_dir)
    delay = seconds_between(F.col("event_ts"), F.col("received_ts"))
    readings = fleet.readings.select(
        "sensor_id", "temperature", delay.alias("delay_seconds")
    )
    values = unpivot_metrics(
        fleet.with_sensor(readings, "model"),
        ["temperature", "delay_seconds"],
        keep=["model"],
    )
    return sketches.approximate_percentiles(
        values, ["model", "metric"], "value", PERCENTS
    )


def active_sensor_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily and weekly distinct sensor counts per status."""
    return estimate_active_sensors(
        run_daily_sketches(
            Fleet(spark, data_dir).readings, new_run_dir(spark, "sensor-sketches")
        )
    )


def run_daily_sketches(readings: DataFrame, output: str) -> DataFrame:
    """Write one mergeable HyperLogLog sketch of sensor IDs per arrival date and status to ``<output>/sketches``."""
    status_class = F.when(
        normalized_status().isin(*STATUSES), normalized_status()
    ).otherwise("other")
    daily_sketches = (
        readings.filter(has_sensor())
        .groupBy(
            F.to_date("received_ts").alias("received_date"),
            status_class.alias("status_class"),
        )
        .agg(sketches.distinct_sketch(F.col("sensor_id")).alias("sketch"))
    )
    return store_result(daily_sketches, f"{output}/sketches")


def estimate_active_sensors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct sensor counts without rescanning the readings."""
    seven_day_window = (
        Window.partitionBy("status_class")
        .orderBy(F.unix_date("received_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "received_date",
        "status_class",
        F.hll_sketch_estimate("sketch").alias("sensors_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(seven_day_window)).alias(
            "sensors_7d"
        ),
    )


def heavy_hitter_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that send at least 1% of the feed, without keeping a counter for every sensor."""
    heavy_hitters = sketches.heavy_hitters(
        Fleet(spark, data_dir).readings, "sensor_id", HEAVY_HITTER_SHARE
    )
    return heavy_hitters.withColumnRenamed("n", "approx_rows")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic weighted sample of 20 readings per sensor, so every sensor appears and none dominates."""
    readings = Fleet(spark, data_dir).unique_readings(
        "sensor_id", "event_ts", "temperature"
    )
    return sketches.stratified_sample(
        readings, "sensor_id", "reading_id", SAMPLE_PER_SENSOR
    )
