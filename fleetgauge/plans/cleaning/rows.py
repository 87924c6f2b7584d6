"""Row-level cleaning and deduplication of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.json_text import cast_tagged, parse_tagged
from fleetgauge.functions.readings import (
    ALLOWED_BAND,
    VALID_HUMIDITY_RANGE,
    VALID_TEMPERATURE_RANGE,
    has_valid_temperature,
    has_sensor_and_time,
)
from fleetgauge.functions.times import to_local_time
from fleetgauge.operators import cleaning
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.plans.fleet import Fleet

# Fallback limits for sensors with an unknown model.
DEFAULT_LIMITS = {
    "temperature": VALID_TEMPERATURE_RANGE,
    "humidity": VALID_HUMIDITY_RANGE,
}


def valid_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose temperature and humidity are within their sensor model's measurement range."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.readings.select(
        "reading_id", "sensor_id", "event_ts", "temperature", "humidity"
    )
    valid_readings = filter_by_model_limits(readings, fleet, "temperature", "humidity")
    columns = [
        "reading_id",
        "sensor_id",
        "event_ts",
        "model",
        "temperature",
        "humidity",
    ]
    return fleet.without_repeats(valid_readings.select(*columns))


def filter_by_model_limits(df: DataFrame, fleet: Fleet, *measures: str) -> DataFrame:
    """Keep the batch or streaming rows whose ``measures`` are within the sensor model's limits, and add ``model``."""
    models = fleet.table("sensor_models").withColumn("has_limits", F.lit(True))
    limit_columns = [
        f"{bound}_{measure}" for measure in measures for bound in ("min", "max")
    ]
    sensor_limits = fleet.sensors("model").join(
        models.select("model", "has_limits", *limit_columns), "model", "left"
    )

    def get_limits(measure: str) -> tuple[Column, Column]:
        default_min, default_max = DEFAULT_LIMITS[measure]
        return (
            F.when(F.col("has_limits"), F.col(f"min_{measure}")).otherwise(default_min),
            F.when(F.col("has_limits"), F.col(f"max_{measure}")).otherwise(default_max),
        )

    with_limits = skew_aware_join(df, sensor_limits, ["sensor_id"])
    valid_readings = cleaning.filter_valid_range(
        with_limits, {measure: get_limits(measure) for measure in measures}
    )
    return valid_readings.select(*df.columns, "model")


def handle_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings missing a sensor, a timestamp or all climate measurements, and fill null rainfall and status."""
    measures = ["temperature", "humidity", "pressure"]
    df = Fleet(spark, data_dir).readings.select(
        "reading_id", "sensor_id", "event_ts", *measures, "rainfall", "status"
    )
    return cleaning.handle_nulls(
        df, ["sensor_id", "event_ts"], measures, {"rainfall": 0.0, "status": "unknown"}
    )


def drop_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per sensor and timestamp, with the number of duplicates and resends dropped."""
    columns = [
        "sensor_id",
        "event_ts",
        "reading_id",
        "received_ts",
        "temperature",
        "humidity",
        "status",
    ]
    return deduplicate_readings(Fleet(spark, data_dir).readings.select(*columns))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the earliest received reading for each sensor and event timestamp."""
    valid_readings = readings.filter(has_sensor_and_time())
    return cleaning.first_per_key(
        valid_readings, ["sensor_id", "event_ts"], ["received_ts", "reading_id"]
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's UTC calendar columns and the local time at its sensor's site."""
    fleet = Fleet(spark, data_dir)
    df = skew_aware_join(
        fleet.unique_readings("sensor_id", "event_ts"),
        fleet.sensor_sites("time_zone"),
        ["sensor_id"],
    )
    local_ts = to_local_time(F.col("event_ts"), F.col("time_zone"))
    return cleaning.time_features(df, "event_ts").select(
        "reading_id",
        "event_date",
        "event_hour",
        "weekday",
        "hour_start",
        local_ts.alias("local_ts"),
    )


def band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid temperature readings outside the allowed band, with the direction and size of the deviation."""
    valid_readings = Fleet(spark, data_dir).readings.filter(has_valid_temperature())
    df = valid_readings.select("reading_id", "sensor_id", "event_ts", "temperature")
    return cleaning.band_alerts(df, "temperature", ALLOWED_BAND).distinct()


def extract_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the readings' free-form JSON properties as typed columns. Malformed documents or fields yield nulls."""
    df = Fleet(spark, data_dir).unique_readings(
        "props", where=F.col("props").isNotNull()
    )
    props = F.col("props")
    return df.withColumn(
        "props", evaluate_once(parse_tagged(props, ["fw", "retries", "tags", "note"]))
    ).select(
        "reading_id",
        props.isNotNull().alias("parsed"),
        cast_tagged(props["fw"], StringType()).alias("firmware"),
        cast_tagged(props["retries"], LongType()).alias("retries"),
        cast_tagged(props["tags"], ArrayType(StringType())).alias("tags"),
        F.length(cast_tagged(props["note"], StringType())).alias("note_chars"),
    )
