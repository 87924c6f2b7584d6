"""Streaming jobs that maintain tables: deduplication, late-data routing, archiving, upserts and inspection joins."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge.functions.readings import ALLOWED_DELAY, is_on_time, punctuality
from fleetgauge.functions.times import hour_start, seconds_between
from fleetgauge.operators.cleaning import last_per_key
from fleetgauge.operators.codec import valid_messages
from fleetgauge.plans.feed.messages import POSITION_COLUMNS, MESSAGE_ORDER
from fleetgauge.plans.fleet import Fleet
from fleetgauge.session import configured
from fleetgauge.sinks.changelog import ChangeLog, newest
from fleetgauge.sinks.results import append_increment, increment_path, read_stored
from fleetgauge.sources import schemas
from fleetgauge.streaming.joins import TimedStream, join_preceding, start_interval_join
from fleetgauge.streaming.replay import ReplaySource, replay
from fleetgauge.streaming.runner import rows_path, start_foreach_batch
from fleetgauge.streaming.stragglers import start_with_late_rows
from fleetgauge.streaming.windows import deduplicate
from fleetgauge.workspace import new_run_dir

# How far out of order records are expected to arrive, for example across collectors.
ARRIVAL_WATERMARK_DELAY = timedelta(hours=1)

# Allowing more concurrent file writers than routes lets each task write its rows without sorting them first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

INSPECTION_LOOKBACK = timedelta(hours=2)
INSPECTED_READING_SCHEMA = """
    inspection_id bigint, reading_id bigint, sensor_id bigint, inspected_ts timestamp_ntz, faulty int,
    event_ts timestamp_ntz, temperature double
"""

LATEST_STATE_SCHEMA = """
    sensor_id bigint, reading_id bigint, event_ts timestamp_ntz, msg_ts timestamp_ntz, temperature double,
    humidity double, msg_partition int, msg_offset bigint
"""
_RECENCY_ORDER = ("event_ts", *MESSAGE_ORDER)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings with bounded state and no data loss."""
    arrivals = Fleet(spark, data_dir).arrivals(*schemas.PAYLOAD.names)
    output = new_run_dir(spark, "deduplication")
    replay(partial(start_deduplication, output=output), arrivals)
    columns = [
        "reading_id",
        "sensor_id",
        "event_ts",
        "received_ts",
        "temperature",
        "humidity",
    ]
    return read_deduplicated(
        spark, output, schemas.select_fields(schemas.READINGS, *columns)
    )


def start_deduplication(
    readings: DataFrame,
    output: str,
    every: timedelta | None = None,
    disorder: timedelta = ARRIVAL_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append unique readings to ``<output>/rows``; those too late to deduplicate go to ``stragglers``."""
    late_row_sources = {"stragglers": (readings, "received_ts")}
    return start_with_late_rows(
        deduplicate_deliveries(readings, disorder), late_row_sources, output, every
    )


def deduplicate_deliveries(
    readings: DataFrame, disorder: timedelta = ARRIVAL_WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate by ``reading_id``, watermarking on arrival time because event time would drop late readings."""
    return deduplicate(readings, ["reading_id"], "received_ts", disorder)


def read_deduplicated(
    spark: SparkSession, output: str, schema: StructType = schemas.READINGS
) -> DataFrame:
    """Merge the main and late outputs of :func:`start_deduplication`, returning each reading once."""
    rows, late_rows = (
        read_stored(spark, path, schema)
        for path in (rows_path(output), f"{output}/stragglers")
    )
    return rows.unionByName(
        late_rows.dropDuplicates(["reading_id"]).join(rows, "reading_id", "left_anti")
    )


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings that are late or have invalid timestamps to a side table, and report hourly counts."""
    output = new_run_dir(spark, "routing")
    replay(
        partial(start_late_routing, output=output), Fleet(spark, data_dir).arrivals()
    )
    return routing_report(spark, output)


def start_late_routing(
    readings: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each reading, with its ``punctuality``, to ``route=main`` or ``route=side`` under ``<output>/rows``."""
    route = F.when(is_on_time(), "main").otherwise("side")
    routed = readings.withColumns({"punctuality": punctuality(), "route": route})

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches run in the stream's own SparkSession, so this setting does not affect other jobs' writes.
        with configured(batch_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            append_increment(
                batch_df, rows_path(output), batch_id, partition_by=["route"]
            )

    return start_foreach_batch(routed, write_batch, output, every)


def routing_report(spark: SparkSession, output: str) -> DataFrame:
    routed = read_stored(
        spark, rows_path(output), f"{schemas.READINGS.toDDL()}, punctuality string"
    )
    arrival_status = F.col("punctuality")
    delay = seconds_between(F.col("event_ts"), F.col("received_ts"))
    return routed.groupBy(hour_start(F.col("received_ts")).alias("received_hour")).agg(
        *(
            F.count_if(arrival_status == name).alias(f"n_{name}")
            for name in ("on_time", "late", "future", "no_time")
        ),
        F.max(F.when(arrival_status == "late", delay)).alias("max_late_seconds"),
    )


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic byte for byte, and return a fingerprint of every stored record."""
    output = new_run_dir(spark, "raw-archive")
    replay(
        partial(start_raw_archive, output=output),
        Fleet(spark, data_dir).sent_messages(),
    )
    return read_stored(spark, f"{output}/archive", schemas.MESSAGES).select(
        *POSITION_COLUMNS,
        "msg_ts",
        F.length("msg_key").alias("key_bytes"),
        F.array_size("headers").alias("n_headers"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )


def start_raw_archive(
    records: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Write each micro-batch by ID to ``<output>/archive``, and its counts and offset ranges to ``<output>/ledger``."""

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_increment(batch_df, f"{output}/archive", batch_id)
        archived = read_stored(
            batch_df.sparkSession,
            increment_path(f"{output}/archive", batch_id),
            schemas.MESSAGES,
        )
        offset_ranges = archived.groupBy("msg_partition").agg(
            F.count("*").alias("n_records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        append_increment(offset_ranges, f"{output}/ledger", batch_id)

    return start_foreach_batch(records, archive_batch, output, every)


def stream_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest reading per sensor, upserted from the topic."""
    output = new_run_dir(spark, "latest-state")
    replay(
        partial(start_latest_state, output=output),
        Fleet(spark, data_dir).sent_messages(),
    )
    return latest_state(spark, output).read().drop(*POSITION_COLUMNS)


def start_latest_state(
    records: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each sensor's latest reading, applying corrections and ignoring stale or future-dated readings."""
    table = latest_state(records.sparkSession, output)

    def upsert_batch(messages: DataFrame, batch_id: int) -> None:
        table.append(last_per_key(messages, ["sensor_id"], _RECENCY_ORDER), batch_id)

    valid_readings = valid_messages(records).filter(
        F.col("event_ts") <= F.col("msg_ts")
    )
    return start_foreach_batch(
        valid_readings.select(*schemas.PAYLOAD.names, *MESSAGE_ORDER),
        upsert_batch,
        output,
        every,
    )


def latest_state(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(
        spark,
        f"{output}/latest",
        LATEST_STATE_SCHEMA,
        newest(["sensor_id"], _RECENCY_ORDER),
    )


def stream_inspection_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inspection to the sensor's readings from the preceding two hours with a stream-stream join."""
    fleet = Fleet(spark, data_dir)
    output = new_run_dir(spark, "inspection-join")
    arrivals = fleet.arrivals("reading_id", "sensor_id", "event_ts", "temperature")
    inspections = ReplaySource(fleet.table("inspections"), "inspected_ts")
    replay(partial(start_inspection_join, output=output), inspections, arrivals)
    return read_stored(spark, rows_path(output), INSPECTED_READING_SCHEMA)


def start_inspection_join(
    inspections: DataFrame,
    readings: DataFrame,
    output: str,
    every: timedelta | None = None,
    disorder: timedelta = ARRIVAL_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append joined rows to ``<output>/rows``; inputs more than ``disorder`` out of order go to late-row tables."""
    join_inputs = dict(
        zip(
            ("straggling_inspections", "straggling_readings"),
            _build_join_inputs(inspections, readings, disorder),
        )
    )
    return start_interval_join(
        join_inputs, inspected_readings, "sensor_id", INSPECTION_LOOKBACK, output, every
    )


def inspected_readings(
    inspections: DataFrame,
    readings: DataFrame,
    disorder: timedelta = ARRIVAL_WATERMARK_DELAY,
) -> DataFrame:
    inspection_stream, reading_stream = _build_join_inputs(
        inspections, readings, disorder
    )
    reading_stream = reading_stream._replace(
        rows=reading_stream.rows.select(
            "reading_id", "sensor_id", "event_ts", "temperature"
        )
    )
    joined = join_preceding(
        inspection_stream, reading_stream, "sensor_id", INSPECTION_LOOKBACK
    )
    return joined.select(
        "inspection_id",
        "reading_id",
        "sensor_id",
        "inspected_ts",
        "faulty",
        "event_ts",
        "temperature",
    )


def _build_join_inputs(
    inspections: DataFrame, readings: DataFrame, disorder: timedelta
) -> tuple[TimedStream, TimedStream]:
    return (
        TimedStream(inspections, "inspection_id", "inspected_ts", disorder),
        TimedStream(
            readings.filter(is_on_time()),
            "reading_id",
            "event_ts",
            ALLOWED_DELAY + disorder,
        ),
    )
