"""Per-sensor models: sigma-clipped statistics, humidity imputation, multivariate anomaly scores and forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import value_range, weighted_mean
from fleetgauge.functions.readings import (
    VALID_HUMIDITY_RANGE,
    has_valid_humidity,
    has_valid_temperature,
    has_sensor,
    real_humidity,
)
from fleetgauge.functions.times import HOUR, from_epoch, to_epoch_hours, time_literal
from fleetgauge.operators.clipping import sigma_clip
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.outliers import mahalanobis_scores
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import store_result
from fleetgauge.workspace import new_run_dir

MIN_READINGS = 30

# The 99.9th percentile of the score for a bivariate normal distribution.
ANOMALY_SCORE_THRESHOLD = 13.8
STUCK_SENSOR_VARIANCE = 0.01

FORECAST_START = datetime(2025, 4, 2)
MIN_HISTORY_HOURS = 48
LEVEL_HALF_LIFE_HOURS = 2
LEVEL_DECAY_PER_HOUR = 0.95


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics per sensor after sigma clipping until no outliers remain."""
    clipped = sigma_clip(
        Fleet(spark, data_dir).unique_readings("sensor_id", "temperature"),
        "sensor_id",
        "temperature",
    )
    return clipped.withColumnsRenamed(
        {
            "passes": "rounds",
            "mean": "avg_temperature",
            "least": "min_temperature",
            "greatest": "max_temperature",
        }
    )


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose temperature and humidity are jointly anomalous for the sensor, by Mahalanobis distance."""
    valid = Fleet(spark, data_dir).readings.filter(
        has_sensor() & has_valid_temperature() & has_valid_humidity()
    )
    readings = valid.select("reading_id", "sensor_id", "temperature", "humidity")
    scored = mahalanobis_scores(
        readings,
        readings.distinct(),
        ["sensor_id"],
        "temperature",
        "humidity",
        MIN_READINGS,
        STUCK_SENSOR_VARIANCE,
    )
    return scored.filter(F.col("score") > ANOMALY_SCORE_THRESHOLD).distinct()


def humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid humidity from a per-sensor regression on temperature, with a fleet-wide fallback."""
    valid = Fleet(spark, data_dir).readings.filter(
        has_sensor() & has_valid_temperature()
    )
    readings = valid.select(
        "reading_id", "sensor_id", "temperature", real_humidity().alias("humidity")
    )
    models = run_humidity_fit(
        readings.filter(F.isnotnull("humidity")).distinct(),
        new_run_dir(spark, "humidity-lines"),
    )
    return impute_humidity(readings.filter(F.isnull("humidity")).distinct(), models)


def run_humidity_fit(training: DataFrame, output: str) -> DataFrame:
    """Fit a linear regression for each sensor with enough readings and write the models to ``<output>/lines``.

    The fleet-wide model is stored under a null ``sensor_id``.
    """
    models = training.rollup("sensor_id").agg(
        F.count("*").alias("n"),
        value_range(F.col("temperature")).alias("temperature_span"),
        F.regr_slope("humidity", "temperature").alias("slope"),
        F.regr_intercept("humidity", "temperature").alias("intercept"),
    )
    is_valid_fit = (F.col("temperature_span") > 0) & (
        ~has_sensor() | (F.col("n") >= MIN_READINGS)
    )
    return store_result(models.filter(is_valid_fit), f"{output}/lines")


def impute_humidity(readings: DataFrame, models: DataFrame) -> DataFrame:
    coefficients = F.struct("slope", "intercept").alias("own_line")
    model = F.coalesce(
        "own_line", models.filter(~has_sensor()).select(coefficients).scalar()
    )
    return skew_aware_join(
        readings, models.select("sensor_id", coefficients), ["sensor_id"]
    ).select(
        "reading_id",
        "sensor_id",
        F.when(F.isnull("own_line"), "fleet").otherwise("sensor").alias("fit_kind"),
        VALID_HUMIDITY_RANGE.clamp(
            model["intercept"] + model["slope"] * F.col("temperature")
        ).alias("imputed_humidity"),
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each sensor's hourly temperature for the 24 hours from ``start``, using only data available by then.

    The forecast is a seasonal baseline (the sensor's mean temperature for that hour of day) plus its
    recency-weighted residual, which decays exponentially with the time since the sensor's last reading.
    """
    hour = F.col("hour")
    temperature = F.col("temperature")
    history = (
        Fleet(spark, data_dir).hourly_means(known_before=start).repartition("sensor_id")
    )
    history = history.withColumn(
        "last_hour", F.max(hour).over(Window.partitionBy("sensor_id"))
    )
    recency_weight = F.pow(0.5, (F.col("last_hour") - hour) / LEVEL_HALF_LIFE_HOURS)
    hour_of_day_stats = history.groupBy(
        "sensor_id", "last_hour", F.pmod(hour, F.lit(24)).alias("day_hour")
    ).agg(
        F.count("*").alias("n"),
        F.avg(temperature).alias("usual"),
        weighted_mean(temperature, recency_weight).alias("recent"),
        F.sum(recency_weight).alias("recency"),
    )
    models = hour_of_day_stats.groupBy("sensor_id", "last_hour").agg(
        F.sum("n").alias("n_hours"),
        F.map_from_entries(F.collect_list(F.struct("day_hour", "usual"))).alias(
            "profile"
        ),
        weighted_mean(F.col("usual"), F.col("n")).alias("mean"),
        weighted_mean(F.col("recent") - F.col("usual"), F.col("recency")).alias(
            "departure"
        ),
    )
    first_hour = to_epoch_hours(time_literal(start))
    baseline = F.coalesce(F.try_element_at("profile", F.pmod(hour, F.lit(24))), "mean")
    forecast = baseline + F.col("departure") * F.pow(
        LEVEL_DECAY_PER_HOUR, hour - F.col("last_hour")
    )
    return (
        models.filter(F.col("n_hours") >= MIN_HISTORY_HOURS)
        .withColumn("hour", F.explode(F.sequence(first_hour, first_hour + 23)))
        .select(
            "sensor_id",
            from_epoch(hour, HOUR).alias("hour_start"),
            forecast.alias("forecast"),
        )
    )
