"""Batch jobs over the topic: quarantining invalid messages, recovering trial messages and analyzing a time range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.json_text import parse_object
from fleetgauge.functions.numbers import Bounds
from fleetgauge.functions.readings import temperature_stats
from fleetgauge.functions.times import SECOND, from_epoch
from fleetgauge.operators.cleaning import last_per_key, quarantine
from fleetgauge.operators.codec import (
    REQUIRED_FIELDS,
    decode_messages,
    payload_text,
    valid_messages,
)
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import read_stored, store_result
from fleetgauge.sources import schemas
from fleetgauge.sources.files import spread, write_files
from fleetgauge.sources.topics import filter_by_send_time
from fleetgauge.workspace import materialize, new_run_dir

POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Sort order for last-write-wins deduplication of messages for the same reading.
MESSAGE_ORDER = ("msg_ts", *POSITION_COLUMNS)

RAW_COLUMNS = ("msg_key", "msg_value")

TRIAL_PAYLOAD_SCHEMA = schemas.build_schema(
    sensor=LongType(), epoch=LongType(), temp_f=DoubleType()
)
# Valid range in Unix epoch seconds, up to the start of 2100.
TRIAL_EPOCHS = Bounds(0, 4_102_444_800)

ANALYSIS_START = datetime(2025, 4, 2, 6)
ANALYSIS_END = datetime(2025, 4, 3, 6)


def validate_messages(
    records: DataFrame,
    payload_schema: StructType = schemas.PAYLOAD,
    required_fields: Sequence[str] = REQUIRED_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode and validate batch or streaming records, retaining their topic position and the ``keep`` columns.

    Raw bytes are retained only for invalid records, so the result is cheap to cache.
    """
    raw_columns = (
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
        for name in RAW_COLUMNS
    )
    decoded = decode_messages(records, payload_schema, required_fields)
    return decoded.select(
        *keep,
        *POSITION_COLUMNS,
        "msg_ts",
        *payload_schema.names,
        *raw_columns,
        "reason",
    )


def split_valid_and_quarantined(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return decoded valid messages and quarantined ones with raw bytes and reason, both with their topic position."""
    valid, invalid = quarantine(validated)
    return valid.drop(*RAW_COLUMNS), invalid.select(
        *POSITION_COLUMNS, "msg_ts", *RAW_COLUMNS, "reason"
    )


def decode_readings(records: DataFrame) -> DataFrame:
    """Decode valid messages into the archive schema. A missing ``received_ts`` defaults to the message timestamp."""
    readings = valid_messages(records, schemas.READINGS)
    return readings.withColumn(
        "received_ts", F.coalesce("received_ts", "msg_ts")
    ).select(*schemas.READINGS.names)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's valid and invalid messages separately and return each invalid message's rejection reason."""
    quarantined = run_quarantine(
        Fleet(spark, data_dir).messages, new_run_dir(spark, "quarantine")
    )
    return quarantined.select(
        *POSITION_COLUMNS,
        "reason",
        F.length("msg_value").cast("bigint").alias("value_bytes"),
    )


def run_quarantine(records: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/readings`` and ``<output>/quarantine`` and return the quarantined messages."""
    valid, invalid = split_valid_and_quarantined(
        materialize(validate_messages(spread(records)))
    )
    write_files(valid, f"{output}/readings")
    return store_result(invalid, f"{output}/quarantine")


def topic_range_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean one day of the topic's messages as a batch and write a summary per sensor."""
    records = filter_by_send_time(
        Fleet(spark, data_dir).messages, ANALYSIS_START, ANALYSIS_END
    )
    return run_range_analysis(records, new_run_dir(spark, "range-analysis"))


def run_range_analysis(records: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/quarantine`` and ``<output>/analysis``, summarizing only the latest message per reading."""
    valid, invalid = split_valid_and_quarantined(
        materialize(validate_messages(spread(records)))
    )
    write_files(invalid, f"{output}/quarantine")
    summary = (
        last_per_key(valid, ["reading_id"], MESSAGE_ORDER)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *temperature_stats("min", "avg", "max"),
        )
    )
    return store_result(summary, f"{output}/analysis")


def recover_trial_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert messages in the trial producer's schema to standard readings and store them."""
    return run_trial_recovery(
        Fleet(spark, data_dir).messages, new_run_dir(spark, "trial-readings")
    )


def run_trial_recovery(records: DataFrame, output: str) -> DataFrame:
    """Append the trial messages not yet in ``<output>/readings`` and return the full table."""
    text = F.col("msg_value").cast("string")
    payload = F.col("trial")
    # Prefilter to avoid parsing most payloads: the field name must appear literally or use a Unicode escape.
    candidates = records.filter(text.contains("epoch") | text.contains("\\u"))
    converted = (
        candidates.withColumn(
            "trial", evaluate_once(parse_object(payload_text(), TRIAL_PAYLOAD_SCHEMA))
        )
        .filter(payload["sensor"].isNotNull() & TRIAL_EPOCHS.contain(payload["epoch"]))
        .select(
            *POSITION_COLUMNS,
            payload["sensor"].alias("sensor_id"),
            from_epoch(payload["epoch"], SECOND).alias("event_ts"),
            ((payload["temp_f"] - 32) * 5 / 9).alias("temperature"),
        )
    )
    spark = records.sparkSession
    path = f"{output}/readings"
    new_readings = converted.join(
        read_stored(spark, path, converted.schema), list(POSITION_COLUMNS), "left_anti"
    )
    write_files(new_readings, path, mode="append")
    return read_stored(spark, path, converted.schema)
