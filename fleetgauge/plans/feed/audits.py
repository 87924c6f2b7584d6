"""Topic audits: payload profiling, log completeness and reconciliation with the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.evaluation import any_of, evaluate_once
from fleetgauge.functions.json_text import json_type, parse_tagged_entries
from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.functions.times import truncate_to_day
from fleetgauge.operators.codec import payload_text, valid_messages
from fleetgauge.operators.series import Series
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sources.files import spread


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per producer, top-level field and JSON type, with first-seen and last-seen timestamps."""
    producer_headers = F.filter(
        "headers", lambda header: header["header_key"] == "producer"
    )
    producer = F.make_valid_utf8(
        F.try_element_at(producer_headers, F.lit(-1))["header_value"].cast("string")
    )
    records = spread(Fleet(spark, data_dir).messages).withColumn(
        "producer", evaluate_once(producer)
    )
    return (
        records.select(
            "producer", "msg_ts", F.inline(parse_tagged_entries(payload_text()))
        )
        .groupBy(
            "producer",
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order timestamps and key skew for each topic partition."""
    records = Fleet(spark, data_dir).messages
    offset = F.col("msg_offset")
    msg_ts = F.col("msg_ts")
    log = Series.of(
        records.select("msg_partition", offset, msg_ts),
        ["msg_partition"],
        ["msg_offset"],
    )
    flagged = log.nearby(
        lambda window: {
            "skips": offset - F.lag(offset).over(window) > 1,
            "reverses": msg_ts < F.lag(msg_ts).over(window),
        },
        before=1,
    ).to_frame()
    offset_stats = flagged.groupBy("msg_partition").agg(
        F.count("*").alias("n_messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) + 1 - F.count("*")).alias("n_missing"),
        F.count_if("skips").alias("n_gaps"),
        F.count_if("reverses").alias("n_reversals"),
    )
    has_key = F.col("msg_key").isNotNull()
    load_stats = (
        records.groupBy("msg_partition", "msg_key")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("value_bytes"),
        )
        .groupBy("msg_partition")
        .agg(
            F.sum(F.when(has_key, 0).otherwise(F.col("n"))).alias("n_null_keys"),
            F.max(F.when(has_key, F.col("n")).otherwise(0)).alias("top_key_messages"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    return offset_stats.join(load_stats, "msg_partition")


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose messages may arrive out of order because they have null or wrong keys, or span partitions.

    A topic guarantees ordering only within a partition, and the key routes each sensor to a single partition.
    """
    messages = valid_messages(spread(Fleet(spark, data_dir).messages))
    expected_key = F.col("sensor_id").cast("string").cast("binary")
    per_sensor = messages.groupBy("sensor_id").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("msg_partition").alias("n_partitions"),
        F.count_if(F.isnull("msg_key")).alias("n_null_keys"),
        F.count_if(F.col("msg_key") != expected_key).alias("n_wrong_keys"),
    )
    return per_sensor.filter(
        (F.col("n_partitions") > 1) | (F.col("n_null_keys") + F.col("n_wrong_keys") > 0)
    )


def reconcile_topic_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading since the log's first day as matching, lost, duplicated, changed or not yet archived."""
    fleet = Fleet(spark, data_dir)
    compare_columns = ["sensor_id", "event_ts", "temperature"]
    first_day = fleet.messages.agg(truncate_to_day(F.min("msg_ts"))).scalar()
    archived = fleet.readings.filter(F.col("received_ts") >= first_day)
    archived = archived.withColumn("temperature", finite_or_null(F.col("temperature")))
    messages = valid_messages(spread(fleet.messages)).select(
        "reading_id", *compare_columns, F.lit(True).alias("is_message")
    )
    combined = messages.union(
        archived.select("reading_id", *compare_columns, F.lit(False))
    )
    n_messages = F.count_if("is_message")
    outcome = (
        F.when(n_messages == 0, "archive_only")
        .when(F.every("is_message"), "topic_only")
        .when(any_of(map(_has_multiple_values, compare_columns)), "differs")
        .when(n_messages > 1, "repeated")
        .otherwise("match")
    )
    return combined.groupBy("reading_id").agg(
        n_messages.alias("n_messages"), outcome.alias("outcome")
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether a group has multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )
