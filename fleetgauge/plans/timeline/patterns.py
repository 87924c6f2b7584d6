"""Long-term patterns in hourly means: sensor drift relative to site peers, and daily seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import weighted_mean
from fleetgauge.functions.times import HOUR, from_epoch
from fleetgauge.operators.correlation import autocorrelation
from fleetgauge.operators.distributions import exact_quantiles
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.plans.fleet import Fleet
from fleetgauge.workspace import materialize

MIN_PEERS = 3
MIN_HOURS = 24

# Hourly means with a range below this threshold are constant up to rounding error.
MIN_SPAN = 1e-6


def peer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean deviation from its site's hourly median, and its drift per day."""
    means = materialize(Fleet(spark, data_dir).hourly_means_by_site().drop("n"))
    medians = exact_quantiles(
        means, ["site_id", "hour"], "temperature", {"median": 0.5}
    )
    medians = materialize(medians.filter(F.col("n") >= MIN_PEERS).drop("n"))
    deviation = F.col("temperature") - F.col("median")
    return (
        skew_aware_join(means, medians, ["site_id", "hour"], "inner")
        .groupBy("sensor_id", "site_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(deviation).alias("mean_deviation"),
            (F.regr_slope(deviation, "hour") * 24).alias("drift_per_day"),
        )
        .filter(F.col("n_hours") >= MIN_HOURS)
    )


def site_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each site's hourly temperature at lags of 1 to 24 hours to detect cycles."""
    hourly_means = _hourly_site_means(Fleet(spark, data_dir))
    correlations = autocorrelation(
        hourly_means, ["site_id"], "hour", "temperature", max_lag=24, min_span=MIN_SPAN
    )
    return correlations.filter(F.col("n_pairs") >= MIN_HOURS).withColumnRenamed(
        "lag", "lag_hours"
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each site's hourly temperature into trend, daily seasonal and remainder components.

    ``trend`` is a centred 24-hour moving average and requires all 25 hours in its window. ``seasonal`` is the
    site's mean detrended value for that hour of day, centred on zero, and requires a value for all 24 hours.
    The windows run over hourly means, so partition size is bounded by the time range regardless of reading volume.
    """
    observed = F.col("temperature")
    by_site = Window.partitionBy("site_id")
    hour_of_day = F.pmod("hour", F.lit(24))
    inner, outer = (
        by_site.orderBy("hour").rangeBetween(-half_width, half_width)
        for half_width in (11, 12)
    )
    # The two endpoint hours appear in only one of the sums, so they get half weight.
    trend = F.when(
        F.count("*").over(outer) == 25,
        (F.sum(observed).over(inner) + F.sum(observed).over(outer)) / 48,
    )
    by_site_hour = Window.partitionBy("site_id", hour_of_day)
    first_effect = F.when(F.col("hour") == F.col("first_hour"), F.col("effect"))
    seasonal = F.when(
        F.count(first_effect).over(by_site) == 24,
        F.col("effect") - F.avg(first_effect).over(by_site),
    )
    return (
        _hourly_site_means(Fleet(spark, data_dir))
        .withColumn("trend", trend)
        .withColumn("effect", F.avg(observed - F.col("trend")).over(by_site_hour))
        .withColumn("first_hour", F.min("hour").over(by_site_hour))
        .select("site_id", from_epoch(F.col("hour"), HOUR), observed, "trend", seasonal)
        .toDF("site_id", "hour_start", "observed", "trend", "seasonal")
        .withColumn("remainder", F.col("observed") - F.col("trend") - F.col("seasonal"))
    )


def _hourly_site_means(fleet: Fleet) -> DataFrame:
    mean = weighted_mean(F.col("temperature"), F.col("n"))
    return (
        fleet.hourly_means_by_site()
        .groupBy("site_id", "hour")
        .agg(mean.alias("temperature"))
    )
