"""Streaming alerts: out-of-range temperatures, sensor inactivity, heat alarms and anomalies against a baseline."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from fleetgauge.functions.numbers import TOLERANCE
from fleetgauge.functions.readings import (
    ALLOWED_BAND,
    ALLOWED_DELAY,
    has_valid_temperature,
    has_sensor,
    is_on_time,
    nominal_interval,
)
from fleetgauge.functions.times import MICROSECOND, time_literal
from fleetgauge.operators.cleaning import band_alerts
from fleetgauge.operators.codec import encode_rows, valid_messages
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.plans.cleaning.rows import filter_by_model_limits
from fleetgauge.plans.feed.consumer import start_consumer
from fleetgauge.plans.feed.messages import POSITION_COLUMNS
from fleetgauge.plans.feed.producer import delivery_id
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import read_stored, store_result
from fleetgauge.sources import schemas
from fleetgauge.sources.files import read_files
from fleetgauge.sources.topics import ALERTS_TOPIC, FolderTopic, Topic
from fleetgauge.streaming.alarms import HysteresisAlarm
from fleetgauge.streaming.replay import replay, replay_appending
from fleetgauge.streaming.runner import rows_path
from fleetgauge.streaming.windows import sessions
from fleetgauge.workspace import new_run_dir

_TEMPERATURE_READING_SCHEMA = schemas.select_fields(
    schemas.READINGS, "reading_id", "sensor_id", "event_ts", "temperature"
)
ALERT_SCHEMA = StructType(
    [
        *schemas.select_fields(schemas.MESSAGES, *POSITION_COLUMNS),
        *_TEMPERATURE_READING_SCHEMA,
    ]
).add("band", StringType())
TRANSITION_SCHEMA = StructType([*_TEMPERATURE_READING_SCHEMA]).add(
    "transition", StringType()
)

TIMEOUT_INTERVALS = 3
DEFAULT_INTERVAL_SECONDS = 3600

HEAT_ALARM = HysteresisAlarm(
    "sensor_id", "event_ts", "reading_id", "temperature", on_above=35.0, off_below=32.0
)

BASELINE_SCHEMA = (
    "sensor_id bigint, slot bigint, n bigint, expected double, spread double"
)
TRAINING_END = datetime(2025, 4, 2)
SLOT_HOURS = 3
MIN_SLOT_READINGS = 5
MIN_STDDEV = 0.5
ANOMALY_Z_THRESHOLD = 4


def stream_clean_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and publish an alert for every plausible temperature outside the allowed band."""
    fleet = Fleet(spark, data_dir)
    alerts = FolderTopic.new(spark, ALERTS_TOPIC)
    start_query = partial(
        start_band_alerts,
        fleet=fleet,
        alerts=alerts,
        output=new_run_dir(spark, "band-alerts"),
    )
    replay(start_query, fleet.sent_messages())
    return valid_messages(alerts.read(spark).select("msg_value"), ALERT_SCHEMA).select(
        *ALERT_SCHEMA.names
    )


def start_band_alerts(
    records: DataFrame,
    fleet: Fleet,
    alerts: Topic,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish alerts keyed by sensor. Each identifies its source message so consumers can deduplicate redeliveries."""

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        alerts.publish(
            encode_rows(detect_plausible_alerts(messages, fleet), "sensor_id"),
            delivery_id(output, batch_id),
        )

    return start_consumer(records, publish_batch, output, every)


def detect_plausible_alerts(messages: DataFrame, fleet: Fleet) -> DataFrame:
    """Return band alerts for temperatures within model limits, from a batch or stream of valid messages."""
    within_limits = filter_by_model_limits(messages, fleet, "temperature")
    return band_alerts(within_limits, "temperature", ALLOWED_BAND).select(
        *ALERT_SCHEMA.names
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert as soon as a sensor has been inactive for three of its reporting intervals."""
    fleet = Fleet(spark, data_dir)
    return replay_appending(
        partial(silences, fleet=fleet), fleet.arrivals("sensor_id", "event_ts")
    )


def silences(readings: DataFrame, fleet: Fleet) -> DataFrame:
    """Detect inactivity using session windows with the sensor's timeout as the gap, so no separate timer is needed."""
    valid_readings = fleet.with_sensor(
        readings.filter(has_sensor() & is_on_time()), "interval_s"
    )
    timeout = (
        F.coalesce(nominal_interval(), F.lit(DEFAULT_INTERVAL_SECONDS))
        * TIMEOUT_INTERVALS
    )
    # A reading exactly at the lateness cutoff can still arrive and extend the session.
    watermark_delay = ALLOWED_DELAY + MICROSECOND
    closed_sessions = sessions(
        valid_readings,
        ["sensor_id"],
        "event_ts",
        [F.max("event_ts").alias("last_seen_ts")],
        timeout,
        watermark_delay,
    )
    return closed_sessions.select(
        "sensor_id", "last_seen_ts", F.col("session_end").alias("alert_ts")
    )


def stream_alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise a sensor's heat alarm above 35 degrees and clear it below 32; the hysteresis prevents flapping."""
    output = new_run_dir(spark, "heat-alarms")
    replay(
        partial(start_heat_alarms, output=output),
        Fleet(spark, data_dir).arrivals(*_TEMPERATURE_READING_SCHEMA.names),
    )
    return read_stored(spark, rows_path(output), TRANSITION_SCHEMA)


def start_heat_alarms(
    readings: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    valid_readings = readings.filter(
        has_sensor() & has_valid_temperature() & is_on_time()
    ).select(*_TEMPERATURE_READING_SCHEMA.names)
    return HEAT_ALARM.start(valid_readings, ALLOWED_DELAY, output, every)


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a temperature baseline per sensor and time of day on historical data, then score the topic against it."""
    fleet = Fleet(spark, data_dir)
    baseline = run_baseline_training(
        fleet, TRAINING_END, new_run_dir(spark, "baseline")
    )
    return replay_appending(
        partial(anomaly_scores, baseline=baseline), fleet.sent_messages()
    )


def run_baseline_training(fleet: Fleet, cutoff: datetime, output: str) -> DataFrame:
    """Compute and store the baseline per sensor and time-of-day slot from readings received before ``cutoff``."""
    history = fleet.timed_temperatures("received_ts").filter(
        F.col("received_ts") < time_literal(cutoff)
    )
    slot_stats = (
        history.drop("received_ts")
        .distinct()
        .groupBy("sensor_id", _time_slot().alias("slot"))
        .agg(
            F.count("*").alias("n"),
            F.avg("temperature").alias("expected"),
            F.greatest(F.stddev_samp("temperature"), F.lit(MIN_STDDEV)).alias("spread"),
        )
    )
    return store_result(
        slot_stats.filter(F.col("n") >= MIN_SLOT_READINGS), f"{output}/baseline"
    )


def read_baseline(spark: SparkSession, output: str) -> DataFrame:
    return read_files(spark, f"{output}/baseline", BASELINE_SCHEMA)


def anomaly_scores(records: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score every valid message that has a temperature; ``is_anomaly`` is null when no baseline row matches."""
    readings = valid_messages(records).filter(F.col("temperature").isNotNull())
    with_slot = readings.select(
        *POSITION_COLUMNS, "sensor_id", "temperature", _time_slot().alias("slot")
    )
    is_anomaly = (
        F.abs(F.col("temperature") - F.col("expected"))
        > ANOMALY_Z_THRESHOLD * F.col("spread") + TOLERANCE
    )
    return skew_aware_join(with_slot, baseline, ["sensor_id", "slot"]).select(
        *POSITION_COLUMNS,
        "sensor_id",
        "temperature",
        "expected",
        "spread",
        is_anomaly.alias("is_anomaly"),
    )


def _time_slot() -> Column:
    return F.floor(F.hour("event_ts") / SLOT_HOURS)
