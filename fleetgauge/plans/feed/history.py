"""Incremental maintenance of stored tables as corrections and new loads arrive."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.numbers import weighted_mean
from fleetgauge.functions.readings import (
    has_sensor_and_time,
    real_temperature,
    temperature_stats,
)
from fleetgauge.functions.times import as_utc, time_literal
from fleetgauge.operators.cleaning import last_per_key
from fleetgauge.operators.codec import valid_messages
from fleetgauge.plans.feed.messages import MESSAGE_ORDER
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.upsert import UpsertTable
from fleetgauge.sources import schemas
from fleetgauge.sources.files import spread
from fleetgauge.workspace import materialize, new_run_dir

HISTORY_SCHEMA = """
    reading_id bigint, sensor_id bigint, event_ts timestamp_ntz, temperature double, humidity double,
    origin string, msg_ts timestamp_ntz, msg_partition int, msg_offset bigint, arrival_date date
"""
DAILY_SUMMARY_SCHEMA = """
    sensor_id bigint, event_date date, n bigint, n_temperature bigint,
    avg_temperature double, min_temperature double, max_temperature double, last_received_ts timestamp_ntz
"""


def merge_topic_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a history table from the archive and upsert the topic's new and corrected readings into it."""
    fleet = Fleet(spark, data_dir)
    return run_history_merge(
        fleet.readings, fleet.messages, new_run_dir(spark, "history")
    )


def run_history_merge(archive: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Upsert ``records`` into ``<output>/history``, initializing it from ``archive`` on the first run.

    The table is partitioned by each reading's first arrival date. Corrections never change that
    date, so rows stay in their partition and a merge rewrites only the affected partitions. Each row
    stores its source message's timestamp and position, so an older message can't overwrite a correction.
    """
    history = UpsertTable(
        archive.sparkSession,
        f"{output}/history",
        HISTORY_SCHEMA,
        partition="arrival_date",
    )
    fields = schemas.PAYLOAD.names
    archived = archive.select(
        *fields, F.to_date("received_ts").alias("arrival_date")
    ).distinct()
    history.initialize(
        archived.withColumn("origin", F.lit("archive")).to(
            StructType.fromDDL(HISTORY_SCHEMA)
        )
    )

    incoming = valid_messages(spread(records)).select(*fields, *MESSAGE_ORDER)
    version = F.struct(*MESSAGE_ORDER)
    existing = history.read().select(
        "reading_id", "origin", "arrival_date", version.alias("stored_version")
    )
    changes = (
        last_per_key(incoming, ["reading_id"], MESSAGE_ORDER)
        .join(existing, "reading_id", "left")
        .filter(F.isnull("stored_version") | (version > F.col("stored_version")))
        .select(
            *incoming.columns,
            F.when(F.col("origin").isin("archive", "updated"), "updated")
            .otherwise("inserted")
            .alias("origin"),
            F.coalesce("arrival_date", F.to_date("msg_ts")).alias("arrival_date"),
        )
    )
    history.upsert(f"merge-{uuid.uuid4().hex}", materialize(changes), ["reading_id"])
    return history.read().select(*fields, "origin")


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily summary per sensor across incremental loads, including late-arriving readings."""
    arrivals = Fleet(spark, data_dir).arrivals()
    return run_daily_summary(
        arrivals.table, arrivals.period_ends(), new_run_dir(spark, "daily-summary")
    )


def run_daily_summary(
    readings: DataFrame, load_cutoffs: Sequence[datetime], output: str
) -> DataFrame:
    """Merge the readings received up to each of ``load_cutoffs`` into ``<output>/summary``, one load at a time.

    The table tracks a high-water mark, so applied loads are skipped and an interrupted run resumes at the
    first pending load. Duplicates of a reading share an arrival time, so they always fall in the same load.
    """
    summary = UpsertTable(
        readings.sparkSession,
        f"{output}/summary",
        DAILY_SUMMARY_SCHEMA,
        partition="event_date",
    )
    high_water_mark = max(
        map(datetime.fromisoformat, summary.applied_changes()), default=datetime.min
    )
    received_ts = F.col("received_ts")
    keys = ["sensor_id", "event_date"]
    merge_aggregates = [
        *rollup_aggregates(),
        F.max("last_received_ts").alias("last_received_ts"),
    ]
    for cutoff in sorted(map(as_utc, load_cutoffs)):
        if cutoff > high_water_mark:
            batch = readings.filter(
                (received_ts > time_literal(high_water_mark))
                & (received_ts <= time_literal(cutoff))
            )
            summary.merge(
                f"{cutoff:%Y%m%dT%H%M%S.%f}",
                materialize(_aggregate_daily(batch)),
                keys,
                merge_aggregates,
            )
            high_water_mark = cutoff
    return summary.read()


def reading_aggregates() -> list[Column]:
    """Return partial aggregates over readings that :func:`rollup_aggregates` can merge later."""
    counts = [
        F.count("*").alias("n"),
        F.count(real_temperature()).alias("n_temperature"),
    ]
    return [*counts, *temperature_stats("avg", "min", "max")]


def rollup_aggregates() -> list[Column]:
    return [
        F.sum("n").alias("n"),
        F.sum("n_temperature").alias("n_temperature"),
        weighted_mean(F.col("avg_temperature"), F.col("n_temperature")).alias(
            "avg_temperature"
        ),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    ]


def _aggregate_daily(batch: DataFrame) -> DataFrame:
    valid = batch.filter(has_sensor_and_time())
    readings = valid.select(
        "reading_id", "sensor_id", "event_ts", "received_ts", "temperature"
    )
    by_sensor_day = readings.distinct().groupBy(
        "sensor_id", F.to_date("event_ts").alias("event_date")
    )
    return by_sensor_day.agg(
        *reading_aggregates(), F.max("received_ts").alias("last_received_ts")
    )
