"""Analysis of variance (ANOVA) of temperature and humidity by sensor, location and time."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import value_range, weighted_mean
from fleetgauge.functions.readings import real_humidity, real_temperature
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.plans.fleet import Fleet
from fleetgauge.workspace import materialize

METRICS = ("temperature", "humidity")
# Map each factor to the column that holds its level.
NUMERIC_FACTORS = {"sensor": "sensor_id", "site": "site_id", "hour": "hour"}
STRING_FACTORS = {"model": "model", "district": "district"}


def variance_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-way ANOVAs of temperature and humidity by sensor, site, district, model and hour of day.

    ``eta_squared`` is the proportion of variance explained by the factor. Both it and ``f_statistic`` are
    null if there are fewer than two levels, or if values are constant within every level.
    """
    fleet = Fleet(spark, data_dir)
    keys = ["metric", "factor"]
    measures = [
        real_temperature().alias("temperature"),
        real_humidity().alias("humidity"),
    ]
    readings = fleet.unique_readings(
        "sensor_id", F.hour("event_ts").alias("hour"), *measures
    )
    districts = fleet.table("sites").select("site_id", "district")
    registry = fleet.sensors("site_id", "model").join(districts, "site_id", "left")
    enriched = skew_aware_join(readings, registry, ["sensor_id"], traffic=fleet.traffic)
    by_factor = enriched.select(*METRICS, F.inline(_factor_levels()))
    values = by_factor.unpivot(["factor", "number", "name"], METRICS, "metric", "value")
    values = values.dropna(subset="value").dropna(how="all", subset=["number", "name"])
    level_stats = materialize(
        values.groupBy(*keys, "number", "name").agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            (F.var_pop("value") * F.count("*")).alias("within"),
            (value_range(F.col("value")) > 0).alias("varies"),
        )
    )

    # Small enough to broadcast: one row per metric and factor.
    grand_means = F.broadcast(
        level_stats.groupBy(*keys).agg(
            weighted_mean(F.col("mean"), F.col("n")).alias("overall")
        )
    )
    all_pairs = spark.createDataFrame(
        itertools.product(METRICS, [*NUMERIC_FACTORS, *STRING_FACTORS]), keys
    )
    n = F.coalesce(F.sum("n"), F.lit(0))
    n_levels = F.count("n")
    ss_between = F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2)
    ss_within = F.sum("within")
    is_defined = (n_levels > 1) & F.bool_or("varies")
    grouped = (
        level_stats.join(grand_means, keys)
        .unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*keys)
    )
    return grouped.agg(
        n.alias("n"),
        n_levels.alias("n_levels"),
        F.when(is_defined, F.try_divide(ss_between, ss_between + ss_within)).alias(
            "eta_squared"
        ),
        F.when(
            is_defined,
            F.try_divide(ss_between * (n - n_levels), ss_within * (n_levels - 1)),
        ).alias("f_statistic"),
    )


def _factor_levels() -> Column:
    """Build an array with one struct per factor, holding the reading's level in ``number`` or ``name``."""

    def build_level_struct(factor: str) -> Column:
        number = (
            F.col(NUMERIC_FACTORS[factor]) if factor in NUMERIC_FACTORS else F.lit(None)
        )
        name = (
            F.col(STRING_FACTORS[factor]) if factor in STRING_FACTORS else F.lit(None)
        )
        return F.struct(
            F.lit(factor).alias("factor"),
            number.cast("long").alias("number"),
            name.alias("name"),
        )

    return F.array(*map(build_level_struct, [*NUMERIC_FACTORS, *STRING_FACTORS]))
