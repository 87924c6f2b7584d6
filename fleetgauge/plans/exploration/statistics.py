"""Distributions, correlations and outliers of the measures, computed over deduplicated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.readings import (
    MEASURES,
    has_valid_pressure,
    has_valid_temperature,
    has_sensor,
    real_humidity,
    real_temperature,
)
from fleetgauge.operators import correlation, distributions, outliers
from fleetgauge.operators.reshaping import unpivot_metrics, fill_missing_cells
from fleetgauge.plans.fleet import Fleet

SITE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev, min, max and exact quartiles of each measure's finite values, including error codes."""
    values = unpivot_metrics(
        Fleet(spark, data_dir).unique_readings(*MEASURES), MEASURES
    )
    stats = distributions.describe(
        values, ["metric"], "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    return fill_missing_cells(stats, {"metric": MEASURES}, ["n"])


def site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of valid temperatures per site. Readings without a site form one group."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.unique_readings(
        "sensor_id", "temperature", where=has_valid_temperature()
    )
    with_site = fleet.with_sensor(readings, "site_id")
    quantiles = {f"p{percent:02d}": percent / 100 for percent in SITE_PERCENTILES}
    return distributions.exact_quantiles(
        with_site, ["site_id"], "temperature", quantiles
    )


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of valid temperature and humidity values per sensor model."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.with_sensor(
        _plausible_climate_readings(fleet, "sensor_id"), "model"
    )
    values = unpivot_metrics(readings, ["temperature", "humidity"], keep=["model"])
    return distributions.shape(values, ["model", "metric"], "value")


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of valid temperature and humidity values, each with 20 equal-width bins."""
    return distributions.histograms(
        _plausible_climate_readings(Fleet(spark, data_dir)),
        ["temperature", "humidity"],
        bins=20,
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each model's temperature distribution with the Kolmogorov-Smirnov statistic."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.with_sensor(fleet.timed_temperatures().distinct(), "model")
    with_date = readings.withColumn("event_date", F.to_date("event_ts"))
    return distributions.day_to_day_distance(
        with_date, ["model"], "event_date", "temperature"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, using the readings where both are valid."""
    readings = Fleet(spark, data_dir).unique_readings(
        real_temperature().alias("temperature"),
        real_humidity().alias("humidity"),
        F.when(has_valid_pressure(), F.col("pressure")).alias("pressure"),
        "rainfall",
        "battery",
        "rssi",
    )
    return correlation.pearson_pairs(readings, MEASURES)


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of the climate measures, which is robust to spikes and error codes."""
    measures = ["temperature", "humidity", "pressure"]
    return correlation.spearman_pairs(
        Fleet(spark, data_dir).unique_readings(*measures), measures
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid temperatures more than three standard deviations from their sensor's mean."""
    filtered = Fleet(spark, data_dir).readings.filter(
        has_sensor() & has_valid_temperature()
    )
    readings = filtered.select("reading_id", "sensor_id", "event_ts", "temperature")
    return outliers.zscore_outliers(
        readings, readings.drop("event_ts").distinct(), ["sensor_id"], "temperature"
    ).distinct()


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finite temperatures outside their sensor's interquartile range (IQR) fences."""
    filtered = Fleet(spark, data_dir).readings.filter(
        has_sensor() & is_finite(F.col("temperature"))
    )
    readings = filtered.select("reading_id", "sensor_id", "temperature")
    return outliers.iqr_outliers(
        readings, readings.distinct(), ["sensor_id"], "temperature"
    ).distinct()


def _plausible_climate_readings(fleet: Fleet, *columns: str) -> DataFrame:
    return fleet.unique_readings(
        *columns,
        real_temperature().alias("temperature"),
        real_humidity().alias("humidity"),
    )
