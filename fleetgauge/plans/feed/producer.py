"""Batch and streaming producers that publish one keyed message per row to a topic."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.codec import encode_rows, valid_messages
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sources import schemas
from fleetgauge.sources.files import spread
from fleetgauge.sources.topics import FolderTopic, Topic
from fleetgauge.streaming.runner import start_foreach_batch


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each archive row as a JSON message keyed by sensor ID, then read the messages back."""
    topic = FolderTopic.new(spark)
    run_producer(Fleet(spark, data_dir).readings, topic)
    schema = schemas.select_fields(
        schemas.READINGS,
        "reading_id",
        "event_ts",
        "received_ts",
        "temperature",
        "status",
        "props",
    )
    return valid_messages(topic.read(spark), schema, required=()).select(
        "topic",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        *schema.names,
    )


def run_producer(
    rows: DataFrame,
    topic: Topic,
    key: str = "sensor_id",
    idempotency_key: str | None = None,
    keep_nulls: bool = False,
) -> None:
    """Publish ``rows`` of any schema to ``topic``.

    Each task encodes and sends its own rows. Messages with the same key go to the same partition.
    """
    topic.publish(encode_rows(spread(rows), key, keep_nulls), idempotency_key)


def start_producer(
    rows: DataFrame,
    topic: Topic,
    output: str,
    key: str = "sensor_id",
    every: timedelta | None = None,
    keep_nulls: bool = False,
) -> StreamingQuery:
    """Publish a stream in micro-batches. A restart resumes from the checkpoint under ``output``."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        topic.publish(
            encode_rows(batch, key, keep_nulls), delivery_id(output, batch_id)
        )

    return start_foreach_batch(rows, publish_batch, output, every)


def delivery_id(output: str, batch_id: int) -> str:
    """Return an idempotency key that is unique per job and micro-batch, and stable across retries."""
    return f"{uuid.uuid5(uuid.NAMESPACE_URL, output).hex}-{batch_id}"
