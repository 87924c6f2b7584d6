"""Streaming consumers that capture the topic's messages and incrementally update hourly averages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType

from fleetgauge.functions.numbers import weighted_mean
from fleetgauge.functions.readings import real_humidity, real_temperature
from fleetgauge.functions.times import to_epoch_hours, hour_start
from fleetgauge.operators.codec import REQUIRED_FIELDS
from fleetgauge.plans.feed.messages import (
    POSITION_COLUMNS,
    validate_messages,
    split_valid_and_quarantined,
)
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.changelog import ChangeLog
from fleetgauge.sinks.results import (
    INCREMENT_COLUMN,
    build_pruning_filter,
    append_increment,
    read_stored,
)
from fleetgauge.sources import schemas
from fleetgauge.sources.topics import Topic
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import cached, start_foreach_batch, starting_with
from fleetgauge.workspace import new_run_dir

HOURLY_AVERAGES_SCHEMA = """
    sensor_id bigint, window_start timestamp_ntz, n bigint, avg_temperature double, avg_humidity double,
    n_temperature bigint, n_humidity bigint
"""
_DEDUP_SCHEMA = StructType([*schemas.PAYLOAD, *schemas.build_schema(hour=LongType())])

# Decoded messages are cached for only one micro-batch, so compressing them costs more than it saves.
_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def start_consumer(
    records: DataFrame,
    process: Callable[[DataFrame, int], None],
    output: str,
    every: timedelta | None = None,
    payload: StructType = schemas.PAYLOAD,
    required: Sequence[str] = REQUIRED_FIELDS,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Pass each micro-batch's valid messages to ``process`` and append invalid ones to ``<output>/quarantine``."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid, invalid = split_valid_and_quarantined(batch)
            # Rebalance to avoid small files, since each task has only a few invalid messages.
            append_increment(
                invalid.hint("rebalance"), f"{output}/quarantine", batch_id
            )
            process(valid, batch_id)

    validated = validate_messages(records, payload, required, keep)
    with starting_with(records.sparkSession, _SETTINGS):
        return start_foreach_batch(validated, handle_batch, output, every)


def capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid topic message to a date-partitioned table exactly once, even across restarts."""
    output = new_run_dir(spark, "capture")
    replay(
        partial(start_capture, output=output), Fleet(spark, data_dir).sent_messages()
    )
    return read_captured(spark, output)


def start_capture(
    records: DataFrame,
    output: str,
    every: timedelta | None = None,
    payload: StructType = schemas.PAYLOAD,
) -> StreamingQuery:
    """Append the decoded messages to ``<output>/readings``, partitioned by the date of ``msg_ts``."""

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with_date = messages.withColumn("capture_date", F.to_date("msg_ts"))
        append_increment(
            with_date, f"{output}/readings", batch_id, partition_by=["capture_date"]
        )

    return start_consumer(records, write_batch, output, every, payload)


def read_captured(
    spark: SparkSession, output: str, payload: StructType = schemas.PAYLOAD
) -> DataFrame:
    envelope = schemas.select_fields(schemas.MESSAGES, *POSITION_COLUMNS, "msg_ts").add(
        "capture_date", DateType()
    )
    return read_stored(spark, f"{output}/readings", StructType([*envelope, *payload]))


def start_tail(
    spark: SparkSession, topic: Topic, output: str, every: timedelta = timedelta(0)
) -> StreamingQuery:
    """Start a long-running capture query from the topic's latest offsets."""
    return start_capture(
        subscribe(spark, topic, output, starting="latest"), output, every
    )


def subscribe(
    spark: SparkSession,
    topic: Topic,
    output: str,
    starting: str = "earliest",
    max_per_batch: int | None = None,
) -> DataFrame:
    """Read the topic as a stream for the job at ``output``. ``starting`` applies only to the job's first run."""
    return topic.stream(spark, starting, max_per_batch, bookmark=f"{output}/attached")


def consume_and_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and maintain hourly averages per sensor, deduplicating retries and including late messages."""
    output = new_run_dir(spark, "hourly-averages")
    replay(
        partial(start_hourly_averages, output=output),
        Fleet(spark, data_dir).sent_messages(),
    )
    return hourly_averages(spark, output).read().drop("n_temperature", "n_humidity")


def start_hourly_averages(
    records: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Update ``<output>/averages`` by appending partial aggregates of each micro-batch's new readings.

    Retries can arrive arbitrarily late, so a watermark cannot bound the deduplication state. The state is stored
    in ``<output>/counted``, clustered by hour so that each micro-batch reads only the hours it contains.
    """
    spark = records.sparkSession
    dedup_state = ChangeLog(
        spark, f"{output}/counted", _DEDUP_SCHEMA, clustered_by=["hour", "sensor_id"]
    )
    averages = hourly_averages(spark, output)

    def update_averages(messages: DataFrame, batch_id: int) -> None:
        incoming = messages.select(
            *schemas.PAYLOAD.names, to_epoch_hours(F.col("event_ts")).alias("hour")
        )
        dedup_state.append(
            incoming.distinct().subtract(
                dedup_state.read().filter(build_pruning_filter(incoming, "hour"))
            ),
            batch_id,
        )
        averages.append(
            _combine_averages(
                _to_partial_averages(dedup_state.changes(since=batch_id))
            ),
            batch_id,
        )

    return start_consumer(records, update_averages, output, every)


def hourly_averages(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(
        spark, f"{output}/averages", HOURLY_AVERAGES_SCHEMA, _combine_averages
    )


def _to_partial_averages(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-row partial aggregate for :func:`_combine_averages`."""
    measures = {"temperature": real_temperature(), "humidity": real_humidity()}
    return readings.select(
        "sensor_id",
        hour_start(F.col("event_ts")).alias("window_start"),
        INCREMENT_COLUMN,
        F.lit(1).alias("n"),
        *(value.alias(f"avg_{name}") for name, value in measures.items()),
        *(
            value.isNotNull().cast("int").alias(f"n_{name}")
            for name, value in measures.items()
        ),
    )


def _combine_averages(subtotals: DataFrame) -> DataFrame:
    measures = ("temperature", "humidity")
    return subtotals.groupBy("sensor_id", "window_start").agg(
        F.sum("n").alias("n"),
        *(
            weighted_mean(F.col(f"avg_{name}"), F.col(f"n_{name}")).alias(f"avg_{name}")
            for name in measures
        ),
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in measures),
        F.max(INCREMENT_COLUMN).alias(INCREMENT_COLUMN),
    )
