"""End-to-end tests for FolderTopic and mock-based tests for KafkaTopic that need no broker."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F

from fleetgauge.plans.fleet import Fleet
from fleetgauge.sources import schemas
from fleetgauge.sources.topics import FolderTopic, KafkaTopic, OffsetRange, open_topic
from fleetgauge.streaming.runner import rows_path, start_appending
from tests.building import make_dataframe, make_message, write_tables
from tests.comparing import assert_same_rows

# Schema of Spark's Kafka source.
KAFKA_RECORD_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int,
    headers array<struct<key: string, value: binary>>
"""
OFFSET_RANGES = [
    OffsetRange(*fields)
    for fields in [(0, 8, 99), (0, 1, 3), (0, 2, 4), (1, 5, 6), (1, 7, 7)]
]


def messages(spark, *values):
    return make_dataframe(
        spark,
        [(value[:1].encode(), value.encode()) for value in values],
        "msg_key binary, msg_value binary",
    )


@pytest.fixture
def kafka_records(spark):
    headers = [{"key": "producer", "value": b"a"}]
    rows = [
        (b"k", b"v", "t", 3, hour, datetime(2025, 3, 30, hour, tzinfo=UTC), 0, headers)
        for hour in (1, 2, 3)
    ]
    return make_dataframe(spark, rows, KAFKA_RECORD_SCHEMA)


def test_publish_partitions_by_key_and_assigns_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for values in (["a1", "b1", "a1"], [], ["a2", "c2"]):
        topic.publish(messages(spark, *values).repartition(2))
    records = topic.read(spark).orderBy("msg_offset").collect()
    assert [record.msg_value[1:] for record in records] == [
        b"1",
        b"1",
        b"1",
        b"2",
        b"2",
    ]
    assert len({record.msg_offset for record in records}) == 5
    assert (
        len({record.msg_partition for record in records if record.msg_key == b"a"}) == 1
    )


def test_publish_is_idempotent_per_delivery_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for delivery_id in ("job-1", "job-1", "job-11"):
        topic.publish(messages(spark, "a"), delivery_id)
    assert topic.read(spark).count() == 2


def test_stream_from_latest_offsets_skips_existing_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    output = str(tmp_path / "output")
    topic.publish(messages(spark, "old"))
    stream = topic.stream(spark, starting="latest")
    topic.publish(messages(spark, "new"))
    start_appending(stream, output).awaitTermination()
    assert_same_rows(
        spark.read.parquet(rows_path(output)).select("msg_value"), [(b"new",)]
    )


def test_folder_topic_reads_overlapping_offset_ranges_without_duplicates(
    spark, tmp_path
):
    records = [
        make_message(offset, None, msg_partition=partition)
        for partition in (0, 1)
        for offset in range(10)
    ]
    topic = Fleet(spark, write_tables(tmp_path, sensor_messages=records)).topic
    unmatched_ranges = [OffsetRange(partition, 0, 9) for partition in range(2, 600)]
    actual = topic.read_offsets(spark, [*OFFSET_RANGES, *unmatched_ranges]).select(
        "msg_partition", "msg_offset"
    )
    assert_same_rows(actual, [(0, 1), (0, 2), (0, 3), (0, 8), (0, 9), (1, 5)])
    assert topic.read_offsets(spark, []).isEmpty()


def test_kafka_reads_only_requested_offset_ranges(spark, kafka_records):
    session = MagicMock(createDataFrame=spark.createDataFrame)
    options = session.read.format.return_value.options
    options.return_value.load.return_value = kafka_records
    KafkaTopic("broker:9092", "t").read_offsets(session, OFFSET_RANGES)

    option_names = ("assign", "startingOffsets", "endingOffsets")
    requests = [
        [json.loads(call.kwargs[name])["t"] for name in option_names]
        for call in options.call_args_list
    ]
    assert requests == [
        [[0, 1], {"0": 1, "1": 5}, {"0": 4, "1": 6}],
        [[0], {"0": 8}, {"0": 99}],
    ]
    assert "subscribe" not in options.call_args.kwargs


def test_open_topic_selects_backend_by_uri_scheme():
    assert open_topic("kafka://one:9092,two:9092", "t") == KafkaTopic(
        "one:9092,two:9092", "t"
    )
    assert open_topic("hdfs:///topics/t", "t") == FolderTopic("hdfs:///topics/t", "t")


def test_kafka_stream_matches_messages_schema(kafka_records):
    session = MagicMock()
    options = session.readStream.format.return_value.options
    options.return_value.load.return_value = kafka_records
    records = KafkaTopic("broker:9092", options={"minPartitions": "4"}).stream(
        session, "latest", per_increment=9
    )

    session.readStream.format.assert_called_once_with("kafka")
    expected_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensor_data",
        "startingOffsets": "latest",
    }
    assert (
        options.call_args.kwargs.items()
        >= {
            **expected_options,
            "maxOffsetsPerTrigger": "9",
            "minPartitions": "4",
        }.items()
    )
    assert records.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert records.select(F.col("headers")[0]["header_key"]).first()[0] == "producer"


def test_kafka_time_range_includes_start_and_excludes_end(kafka_records):
    session = MagicMock()
    options = session.read.format.return_value.options
    options.return_value.load.return_value = kafka_records
    records = KafkaTopic("broker:9092").read(
        session, datetime(2025, 3, 30, 2), datetime(2025, 3, 30, 3)
    )

    assert options.call_args.kwargs["startingTimestamp"] == "1743300000000"
    assert_same_rows(
        records.select("msg_offset", "msg_ts"), [(2, datetime(2025, 3, 30, 2))]
    )


def test_kafka_publish_writes_key_and_value_to_topic(spark):
    messages_df = messages(spark, "a1")
    written_dfs = []
    writer = MagicMock()
    with patch.object(
        type(messages_df),
        "write",
        property(lambda df: written_dfs.append(df) or writer),
    ):
        KafkaTopic("broker:9092", "alerts").publish(messages_df)

    writer.format.assert_called_once_with("kafka")
    assert writer.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "alerts",
    }
    assert [row.asDict() for row in written_dfs[0].collect()] == [
        {"key": b"a", "value": b"a1"}
    ]
