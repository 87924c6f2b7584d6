"""Batch job that validates, cleans and analyzes raw logger lines and writes the results."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import to_epoch_hours
from fleetgauge.operators.cleaning import first_per_key, quarantine
from fleetgauge.operators.distributions import describe
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.plans.cleaning.logger_lines import parse_logger_lines
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import store_result
from fleetgauge.sources.files import spread, write_files
from fleetgauge.workspace import materialize, new_run_dir

METRICS = ["temperature", "humidity"]


def batch_clean_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the loggers' CSV lines and write the valid readings, quarantined lines and daily statistics."""
    return run_batch(
        Fleet(spark, data_dir).table("logger_lines"), new_run_dir(spark, "batch")
    )


def run_batch(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``quarantine``, ``readings``, ``line_counts`` and ``analysis`` in ``output``; return the analysis."""
    parsed = parse_logger_lines(spread(lines), check_measures=True)
    text_if_invalid = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    valid, invalid = quarantine(
        materialize(parsed.withColumn("line_text", text_if_invalid))
    )
    quarantined = store_result(
        invalid.select("file_id", "line_no", "line_text", "reason"),
        f"{output}/quarantine",
    )
    deduplicated = _deduplicate_lines(valid.drop("line_text")).withColumn(
        "event_date", F.to_date("event_ts")
    )
    readings = store_result(
        deduplicated, f"{output}/readings", partition_by=["event_date"]
    )
    write_files(_line_counts(lines, quarantined, readings), f"{output}/line_counts")
    return store_result(_daily_statistics(readings), f"{output}/analysis")


def logger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned logger readings for (sensor, hour) pairs that are missing from the archive."""
    fleet = Fleet(spark, data_dir)
    valid, _ = quarantine(
        parse_logger_lines(spread(fleet.table("logger_lines")), check_measures=True)
    )
    readings = _deduplicate_lines(
        valid.select("sensor_id", "event_ts", *METRICS, "file_id", "line_no")
    ).drop("n_dropped")
    hour = to_epoch_hours(F.col("event_ts")).alias("hour")
    archived_hours = materialize(
        fleet.readings.select(
            "sensor_id", hour, F.lit(True).alias("is_covered")
        ).distinct()
    )
    joined = skew_aware_join(
        readings.select("*", hour), archived_hours, ["sensor_id", "hour"]
    )
    return joined.filter(F.isnull("is_covered")).select(*readings.columns)


def _deduplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate lines from overlapping files by sensor and event time, keeping the first in file order."""
    return first_per_key(valid_lines, ["sensor_id", "event_ts"], ["file_id", "line_no"])


def _line_counts(
    lines: DataFrame, quarantined: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count lines by outcome: header, quarantined, duplicate or kept. The counts sum to the input line count."""
    one = F.lit(1)
    counts = [
        lines.filter(F.col("line_no") == 1).select(one.alias("header")),
        quarantined.select(one.alias("quarantined")),
        readings.select(F.col("n_dropped").alias("duplicate"), one.alias("kept")),
    ]
    counts = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), counts
    )
    totals = counts.agg(
        *(
            F.coalesce(F.sum(outcome), F.lit(0)).alias(outcome)
            for outcome in counts.columns
        )
    )
    return totals.unpivot([], None, "outcome", "n_lines")


def _daily_statistics(readings: DataFrame) -> DataFrame:
    keys = ["event_date", "metric"]
    values = readings.unpivot("event_date", METRICS, "metric", "value")
    counts = values.groupBy(*keys).agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_null")
    )
    return counts.join(
        describe(values, keys, "value", {"median_value": 0.5}).drop("n"), keys, "left"
    )
