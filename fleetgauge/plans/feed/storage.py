"""Archive export, plus compaction and retention for stored readings."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
)

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import hour_start
from fleetgauge.plans.feed.history import rollup_aggregates, reading_aggregates
from fleetgauge.plans.fleet import Fleet
from fleetgauge.session import configured, partition_settings_for
from fleetgauge.sinks.upsert import UpsertTable
from fleetgauge.sources import schemas
from fleetgauge.sources.files import (
    FORMAT_OPTIONS,
    TEXT_COMPRESSION,
    read_files,
    write_files,
)
from fleetgauge.workspace import new_run_dir

RAW_RETENTION_DAYS = 3

# Each stored row is either a raw reading or an hourly aggregate for one sensor. Only aggregates have ``n`` set.
HOURLY_TOTALS_SCHEMA = schemas.build_schema(
    hour_start=TimestampNTZType(),
    n=LongType(),
    n_temperature=LongType(),
    avg_temperature=DoubleType(),
    min_temperature=DoubleType(),
    max_temperature=DoubleType(),
)
STORE_SCHEMA = StructType([*schemas.READINGS, *HOURLY_TOTALS_SCHEMA]).add(
    "received_date", DateType()
)


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the archive through Parquet, JSON and CSV and count the values often lost in serialization."""
    readings = Fleet(spark, data_dir).readings
    output = new_run_dir(spark, "export")
    exports = (
        run_export(readings, output, file_format).withColumn(
            "file_format", F.lit(file_format)
        )
        for file_format in FORMAT_OPTIONS
    )
    text_chars = F.length(F.concat_ws("", "status", "props"))
    return (
        functools.reduce(DataFrame.unionByName, exports)
        .groupBy("file_format", "received_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_finite(F.col("temperature"))).alias("n_nonfinite"),
            F.count_if(F.col("status").isNull()).alias("n_null_status"),
            F.count_if(F.col("status") == "").alias("n_empty_status"),
            F.sum(text_chars).alias("text_chars"),
            F.max("event_ts").alias("max_event_ts"),
        )
    )


def run_export(
    readings: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite ``<output>/<file_format>`` with ``readings``, partitioned by arrival date, and read it back.

    Each task writes the rows it read, so there is no shuffle. JSON and CSV files are gzipped.
    """
    with_date = readings.withColumn("received_date", F.to_date("received_ts"))
    path = f"{output}/{file_format}"
    compression = {} if file_format == "parquet" else TEXT_COMPRESSION
    with configured(
        readings.sparkSession,
        partition_settings_for(readings.sparkSession, readings.count()),
    ):
        write_files(
            with_date, path, file_format, ["received_date"], options=compression
        )
    return read_files(readings.sparkSession, path, with_date.schema, file_format)


def compact_and_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive by date, compact the latest three partitions and downsample the rest to hourly aggregates."""
    output = new_run_dir(spark, "retention")
    run_export(Fleet(spark, data_dir).readings, output, "parquet")
    return describe_store(run_retention(spark, f"{output}/parquet"))


def run_retention(
    spark: SparkSession, store_path: str, retention_days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Apply the retention policy to a Parquet export and return the resulting table.

    Only partitions that still contain raw rows are rewritten, and their replacements are fully written
    before any rows are deleted. Reruns are idempotent, even after an interruption.
    """
    table = UpsertTable(spark, store_path, STORE_SCHEMA, partition="received_date")
    is_raw = F.col("n").isNull()
    keys = ["received_date", "sensor_id", "hour_start"]

    def build_replacement_rows() -> DataFrame:
        stored = table.read()
        partitions = stored.groupBy("received_date").agg(F.bool_or(is_raw)).collect()
        is_recent = F.col("received_date").isin(
            sorted((date for date, _ in partitions), reverse=True)[:retention_days]
        )
        affected = stored.filter(
            F.col("received_date").isin(
                [date for date, has_raw in partitions if has_raw]
            )
        )
        raw = affected.filter(is_raw).drop(*HOURLY_TOTALS_SCHEMA.names)
        expired = raw.filter(~is_recent).withColumn(
            "hour_start", hour_start(F.col("event_ts"))
        )
        totals = (
            expired.select(*keys, "reading_id", "temperature")
            .distinct()
            .groupBy(*keys)
            .agg(*reading_aggregates())
        )
        hourly = (
            totals.union(affected.filter(~is_raw).select(*totals.columns))
            .groupBy(*keys)
            .agg(*rollup_aggregates())
        )
        return (
            raw.filter(is_recent)
            .distinct()
            .unionByName(hourly, allowMissingColumns=True)
        )

    table.change(f"retention-{uuid.uuid4().hex}", build_replacement_rows)
    return table.read()


def describe_store(stored: DataFrame) -> DataFrame:
    """Summarize the stored rows and the readings they represent, per date and ``tier``."""
    is_raw = F.col("n").isNull()
    n_rows = F.count("*").alias("stored_rows")
    raw = (
        stored.filter(is_raw)
        .groupBy("received_date")
        .agg(F.lit("raw").alias("tier"), n_rows, *reading_aggregates())
    )
    hourly = (
        stored.filter(~is_raw)
        .groupBy("received_date")
        .agg(F.lit("hourly"), n_rows, *rollup_aggregates())
    )
    return raw.union(hourly).withColumnRenamed("n", "n_readings").drop("n_temperature")
