"""Data profiling and data quality reports for the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import Bounds
from fleetgauge.functions.readings import (
    MEASURES,
    VALID_HUMIDITY_RANGE,
    VALID_TEMPERATURE_RANGE,
    STATUSES,
    has_sensor,
    is_from_future,
    is_late,
    normalized_status,
)
from fleetgauge.operators import profiling
from fleetgauge.plans.fleet import Fleet

DISCRETE_COLUMNS = ("sensor_id", "status", "battery", "rssi")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, null count, exact distinct count, min and max of each column in the raw archive."""
    return profiling.profile_columns(Fleet(spark, data_dir).readings)


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of missing measures, to distinguish absent instruments from isolated dropouts."""
    return profiling.missing_patterns(
        Fleet(spark, data_dir).unique_readings(*MEASURES), MEASURES
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical or discrete column."""
    return profiling.top_values(
        Fleet(spark, data_dir).unique_readings(*DISCRETE_COLUMNS),
        DISCRETE_COLUMNS,
        k=10,
    )


def status_cross_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reading counts by sensor model and reported status."""
    fleet = Fleet(spark, data_dir)
    status = normalized_status()
    status_class = (
        F.when(status.isin(*STATUSES), status)
        .when(status != "", "other")
        .otherwise("missing")
    )
    per_sensor = (
        fleet.unique_readings("sensor_id", "status")
        .groupBy("sensor_id", status_class.alias("kind"))
        .count()
    )
    with_model = per_sensor.join(fleet.sensors("model"), "sensor_id", "left")
    return profiling.cross_tab(
        with_model, "model", "kind", [*STATUSES, "missing", "other"], weight="count"
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings with duplicate content. Multiple IDs indicate a resend; one ID indicates exact duplicates."""
    content_columns = ["sensor_id", "event_ts", "temperature", "humidity", "pressure"]
    return profiling.duplicate_groups(
        Fleet(spark, data_dir).readings, content_columns, "reading_id"
    ).select(
        F.col("first_id").alias("first_reading_id"),
        "sensor_id",
        "event_ts",
        "copies",
        "n_ids",
        "content_hash",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw archive that fail each of ten data quality rules."""
    fleet = Fleet(spark, data_dir)
    readings = fleet.readings.select(
        "sensor_id", "event_ts", "received_ts", "temperature", "humidity", "status"
    )
    enriched = fleet.with_sensor(readings, F.lit(True).alias("is_registered"))
    failure_rules = {
        "missing_sensor": ~has_sensor(),
        "unknown_sensor": has_sensor() & F.col("is_registered").isNull(),
        "missing_time": F.col("event_ts").isNull(),
        "future_time": is_from_future(),
        "late": is_late(),
        "missing_temperature": F.col("temperature").isNull() | F.isnan("temperature"),
        "temperature_range": _is_out_of_bounds("temperature", VALID_TEMPERATURE_RANGE),
        "humidity_range": _is_out_of_bounds("humidity", VALID_HUMIDITY_RANGE),
        "bad_status": F.col("status").isNull() | ~normalized_status().isin(*STATUSES),
    }
    row_failures = profiling.rule_failures(
        enriched, {name: F.count_if(rule) for name, rule in failure_rules.items()}
    )
    # Count duplicates separately so that only the IDs are shuffled.
    duplicates = profiling.rule_failures(
        fleet.readings, {"repeated_row": F.count("*") - F.count_distinct("reading_id")}
    )
    return row_failures.unionByName(duplicates)


def _is_out_of_bounds(measure: str, bounds: Bounds) -> Column:
    return ~F.isnan(measure) & ~bounds.contain(F.col(measure))
