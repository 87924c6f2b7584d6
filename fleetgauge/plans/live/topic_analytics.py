"""A single topic consumer that validates messages and writes closed hourly, daily and session windows per sensor."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.readings import (
    ALLOWED_DELAY,
    is_on_time,
    punctuality,
    temperature_stats,
)
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    truncate_to_day,
    hour_start,
    seconds_between,
)
from fleetgauge.plans.feed.messages import (
    validate_messages,
    split_valid_and_quarantined,
)
from fleetgauge.plans.fleet import Fleet
from fleetgauge.plans.live.statistics import SESSION_GAP
from fleetgauge.sinks.results import append_increment, read_stored
from fleetgauge.sources import schemas
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.runner import cached, start_foreach_batch
from fleetgauge.streaming.stragglers import (
    select_stream,
    late_event_watermark,
    multiplex_streams,
)
from fleetgauge.streaming.windows import session_clock, sessions
from fleetgauge.workspace import new_run_dir

PERIOD_SCHEMA = "sensor_id bigint, kind string, start_ts timestamp_ntz, end_ts timestamp_ntz, n bigint, avg_temperature double"


def topic_live_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic by hour, day and session, routing invalid and untimely messages to side tables."""
    output = new_run_dir(spark, "topic-analytics")
    replay(
        partial(start_topic_analytics, output=output),
        Fleet(spark, data_dir).sent_messages(),
    )
    return read_stored(spark, f"{output}/periods", PERIOD_SCHEMA)


def start_topic_analytics(
    records: DataFrame,
    output: str,
    every: timedelta | None = None,
    disorder: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append each closed window to ``<output>/periods/kind=<hour, day or session>``.

    Invalid messages go to ``quarantine``. Valid messages that are not on time go to ``untimely`` with their
    ``punctuality``. A message sent on time but read more than ``disorder`` out of order is labelled
    ``overtaken``; this happens when partitions are consumed at different rates.
    """
    validated = validate_messages(records).withColumn("received_ts", F.col("msg_ts"))
    is_counted = F.col("reason").isNull() & is_on_time()
    streams = {
        "periods": closed_periods(validated.filter(is_counted), disorder),
        "messages": validated.withColumns(
            {"is_counted": is_counted, "punctuality": punctuality()}
        ),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_behind_watermark = session_clock(
            F.col("messages.event_ts")
        ) <= late_event_watermark(batch_df.sparkSession, output, batch_id)
        with cached(
            batch_df.filter(
                F.col("periods").isNotNull()
                | ~F.col("messages.is_counted")
                | is_behind_watermark
            )
        ) as output_df:
            untimely, invalid = split_valid_and_quarantined(
                select_stream(output_df, "messages").drop("is_counted", "received_ts")
            )
            append_increment(
                select_stream(output_df, "periods"),
                f"{output}/periods",
                batch_id,
                partition_by=["kind"],
            )
            append_increment(invalid, f"{output}/quarantine", batch_id)
            append_increment(
                untimely.replace("on_time", "overtaken", "punctuality"),
                f"{output}/untimely",
                batch_id,
            )

    return start_foreach_batch(multiplex_streams(streams), write_batch, output, every)


def closed_periods(
    messages: DataFrame, disorder: timedelta = timedelta(0)
) -> DataFrame:
    """Deduplicate by payload and aggregate each sensor's windows that end strictly before the lateness cutoff.

    Hourly and daily windows are modelled as sessions in which each reading's gap extends to the window end,
    so a single stateful aggregation handles all three window types.
    """
    event_ts = F.col("event_ts")
    null_ts = F.lit(None).cast("timestamp_ntz")

    def build_window(kind: str, start: Column, end: Column) -> Column:
        gap_seconds = seconds_between(event_ts, end).alias("open_for")
        return F.struct(F.lit(kind).alias("kind"), start.alias("start_ts"), gap_seconds)

    def deduplicate_and_assign_windows(df: DataFrame) -> DataFrame:
        hour = build_window(
            "hour", hour_start(event_ts), hour_start(event_ts) + F.lit(HOUR)
        )
        day = build_window(
            "day", truncate_to_day(event_ts), truncate_to_day(event_ts) + F.lit(DAY)
        )
        session = build_window("session", null_ts, event_ts + F.lit(SESSION_GAP))
        return df.dropDuplicates().select("*", F.inline(F.array(hour, day, session)))

    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_metrics = {
        name: F.col(name) + 0.0 for name in ("temperature", "humidity")
    }
    payloads = messages.select(*schemas.PAYLOAD.names).withColumns(normalized_metrics)
    keys = ["sensor_id", "kind", "start_ts"]
    aggregates = [F.count("*").alias("n"), *temperature_stats("avg")]
    watermark_delay = ALLOWED_DELAY + disorder + MICROSECOND
    closed_windows = sessions(
        payloads,
        keys,
        "event_ts",
        aggregates,
        F.col("open_for"),
        watermark_delay,
        prepare=deduplicate_and_assign_windows,
    )
    bounds = [
        F.coalesce("start_ts", "session_start").alias("start_ts"),
        F.col("session_end").alias("end_ts"),
    ]
    return closed_windows.select("sensor_id", "kind", *bounds, "n", "avg_temperature")
