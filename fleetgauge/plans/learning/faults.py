"""Sensor fault classification from recent readings, trained on technicians' inspection labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.readings import (
    has_sensor,
    normalized_status,
    real_temperature,
)
from fleetgauge.functions.times import to_epoch_hours, time_literal
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.plans.fleet import Fleet
from fleetgauge.workspace import materialize, new_run_dir

TRAINING_END = datetime(2025, 3, 31)

# Features compare these recent lookback windows with a baseline from the rest of the history period.
RECENT_HOURS = (6, 24)
HISTORY_DAYS = 6

# Pseudo-count of healthy readings added to rate denominators, so small samples don't produce extreme rates.
PRIOR_READINGS = 5


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier inspections and predict the sensor's fault probability for each later one."""
    return run_fault_classifier(
        Fleet(spark, data_dir), TRAINING_END, new_run_dir(spark, "fault-model")
    )


def run_fault_classifier(
    fleet: Fleet, training_end: datetime, output: str
) -> DataFrame:
    """Fit ``<output>/model`` on labelled inspections before ``training_end`` and score those from then on."""
    examples = materialize(
        with_features(
            fleet.table("inspections").filter(F.isnotnull("inspected_ts")), fleet
        )
    )
    is_training = F.col("inspected_ts") < time_literal(training_end)
    labelled = examples.filter(is_training & F.col("faulty").isin(0, 1)).select(
        "faulty", "features"
    )
    # One all-zero example per class acts as a weak prior, so a model can be fit even with no inspections.
    prior = fleet.spark.range(2, numPartitions=1).select(
        "id", array_to_vector(_default_features())
    )
    estimator = LogisticRegression(labelCol="faulty", regParam=0.01, tol=1e-4)
    estimator.fit(labelled.union(prior)).write().overwrite().save(f"{output}/model")

    scored = LogisticRegressionModel.load(f"{output}/model").transform(
        examples.filter(~is_training)
    )
    return scored.select(
        "inspection_id",
        "sensor_id",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )


def with_features(inspections: DataFrame, fleet: Fleet) -> DataFrame:
    """Add ``features`` computed from readings received in the complete hours before each inspection.

    Both sides are reduced to one row per sensor and hour before the join, so high-volume or
    frequently inspected sensors don't increase its fan-out.
    """
    with_hour = inspections.withColumn(
        "visit_hour", to_epoch_hours(F.col("inspected_ts"))
    )
    inspection_day = F.floor(F.col("visit_hour") / 24)
    lookback_days = (
        with_hour.select("sensor_id", "visit_hour")
        .distinct()
        .withColumn(
            "day", F.explode(F.sequence(inspection_day - HISTORY_DAYS, inspection_day))
        )
    )
    features = (
        lookback_days.join(
            _hourly_sensor_stats(fleet).withColumn("day", F.floor(F.col("hour") / 24)),
            ["sensor_id", "day"],
        )
        .filter(F.col("hour") < F.col("visit_hour"))
        .groupBy("sensor_id", "visit_hour")
        .agg(
            F.array(
                *(F.coalesce(feature, F.lit(0.0)) for feature in _feature_aggregates())
            ).alias("features")
        )
    )
    enriched = skew_aware_join(
        with_hour, materialize(features), ["sensor_id", "visit_hour"]
    )
    return enriched.withColumn(
        "features", array_to_vector(F.coalesce("features", _default_features()))
    )


def _hourly_sensor_stats(fleet: Fleet) -> DataFrame:
    readings = fleet.unique_readings(
        "sensor_id", "received_ts", "temperature", "rssi", "status", where=has_sensor()
    )
    hourly = readings.groupBy(
        "sensor_id", to_epoch_hours(F.col("received_ts")).alias("hour")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(real_temperature().isNull()).alias("n_bad"),
        F.count_if(normalized_status() == "error").alias("n_error"),
        F.count_if(normalized_status() == "warn").alias("n_warn"),
        F.avg(real_temperature()).alias("temperature"),
        F.avg("rssi").alias("rssi"),
    )
    window = Window.partitionBy("sensor_id").orderBy("hour")
    current, lag1, lag2 = F.col("temperature"), *(
        F.lag("temperature", offset).over(window) for offset in (1, 2)
    )
    return hourly.withColumns(
        {
            "is_stuck": F.abs(current - lag1) < 1e-6,
            "jerk": F.abs(current - 2 * lag1 + lag2),
        }
    )


def _feature_aggregates() -> list[Column]:
    """Return feature aggregates over the hours before an inspection.

    They cover invalid-value, error and warning rates, stuck values, noise, level shift and signal strength change.
    """
    age_hours = F.col("visit_hour") - F.col("hour")
    noise = F.log1p("jerk")

    def build_window_features(lookback_hours: int) -> list[Column]:
        def if_recent(value: Column) -> Column:
            return F.when(age_hours <= lookback_hours, value)

        def diff_from_baseline(value: Column) -> Column:
            return F.avg(if_recent(value)) - F.avg(
                F.when(age_hours > max(RECENT_HOURS), value)
            )

        smoothed_count = F.sum(if_recent(F.col("n"))) + PRIOR_READINGS
        return [
            *(
                F.sum(if_recent(F.col(name))) / smoothed_count
                for name in ("n_bad", "n_error", "n_warn")
            ),
            F.avg(if_recent(F.col("is_stuck").cast("int"))),
            F.avg(if_recent(noise)),
            diff_from_baseline(noise),
            F.log1p(F.abs(diff_from_baseline(F.col("temperature")))),
            diff_from_baseline(F.col("rssi")),
        ]

    return [
        feature
        for lookback_hours in RECENT_HOURS
        for feature in build_window_features(lookback_hours)
    ]


def _default_features() -> Column:
    return F.array_repeat(F.lit(0.0), len(_feature_aggregates()))
