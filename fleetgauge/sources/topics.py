"""Message topics backed by a Kafka broker or by a directory of records.

Both return records with the ``schemas.MESSAGES`` schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import Folder
from fleetgauge.functions.evaluation import any_of
from fleetgauge.functions.times import EPOCH, as_utc, from_instant, time_literal
from fleetgauge.sources import schemas
from fleetgauge.sources.files import stream_files
from fleetgauge.workspace import new_run_dir

READINGS_TOPIC = "sensor_data"
ALERTS_TOPIC = "sensor_alerts"
KAFKA_SCHEME = "kafka://"


class OffsetRange(NamedTuple):
    """A range of offsets in one partition, from ``start`` (inclusive) to ``end`` (exclusive)."""

    partition: int
    start: int
    end: int


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. credentials or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str = READINGS_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    records_per_task: int = 1_000_000

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the records sent between ``start`` (inclusive) and ``end`` (exclusive).

        Only ``start`` limits the offsets fetched. Because of producer clock skew, an in-range record
        may have a higher offset than the first record with a timestamp past ``end``.
        """
        if start is None:
            start_options = {"startingOffsets": "earliest"}
        else:
            start_ms = (as_utc(start) - EPOCH) // timedelta(milliseconds=1)
            start_options = {
                "startingTimestamp": str(start_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        records = (
            spark.read.format("kafka")
            .options(**self._read_options(start_options))
            .load()
        )
        return filter_by_send_time(from_kafka_records(records), start, end)

    def read_offsets(
        self, spark: SparkSession, ranges: Iterable[OffsetRange]
    ) -> DataFrame:
        """Read each record in ``ranges`` once, skipping offsets that have expired or do not exist yet.

        The connector accepts one range per partition, so additional ranges require separate requests.
        """
        records = spark.createDataFrame([], schemas.MESSAGES)
        for request in itertools.zip_longest(*_merge_ranges_by_partition(ranges)):
            request_ranges = list(filter(None, request))
            options = {
                "assign": [offset_range.partition for offset_range in request_ranges],
                "startingOffsets": {
                    offset_range.partition: offset_range.start
                    for offset_range in request_ranges
                },
                "endingOffsets": {
                    offset_range.partition: offset_range.end
                    for offset_range in request_ranges
                },
            }
            options = {
                name: json.dumps({self.name: value}) for name, value in options.items()
            }
            options = self._read_options({**options, "failOnDataLoss": "false"})
            del options["subscribe"]
            records = records.union(
                from_kafka_records(spark.read.format("kafka").options(**options).load())
            )
        return records

    def stream(
        self,
        spark: SparkSession,
        starting: str = "earliest",
        per_increment: int | None = None,
        bookmark: str | None = None,
    ) -> DataFrame:
        """Stream from the ``earliest`` or ``latest`` offsets, at most ``per_increment`` records per micro-batch.

        ``bookmark`` is ignored because the connector stores the starting offsets in the job's checkpoint.
        """
        rate_limit = (
            {"maxOffsetsPerTrigger": str(per_increment)} if per_increment else {}
        )
        options = self._read_options({"startingOffsets": starting, **rate_limit})
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish ``msg_key`` and ``msg_value`` from each task at least once; Kafka can't deduplicate deliveries."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**options).save()

    def _read_options(self, extra_options: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            # Split a Kafka partition with a hot key across multiple tasks.
            "maxRecordsPerPartition": str(self.records_per_task),
            **extra_options,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files under ``path``, for running without a broker.

    Each delivery is committed atomically as a subdirectory ``<first offset>-<label>``. Offsets are increasing
    but not consecutive, which avoids a shuffle when publishing. Only one producer may write at a time.
    """

    path: str
    name: str = READINGS_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 64

    @classmethod
    def new(cls, spark: SparkSession, name: str = READINGS_TOPIC) -> FolderTopic:
        """Create an empty topic in the shared directory."""
        folder = Folder(spark, new_run_dir(spark, name))
        folder.create()
        return cls(folder.path, name)

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the records sent between ``start`` (inclusive) and ``end`` (exclusive)."""
        records = (
            spark.read.schema(schemas.MESSAGES)
            .options(**self._read_options())
            .parquet(self.path)
        )
        return filter_by_send_time(records, start, end)

    def read_offsets(
        self, spark: SparkSession, ranges: Iterable[OffsetRange]
    ) -> DataFrame:
        """Read each record in ``ranges`` once, even if the ranges overlap."""
        partition = F.col("msg_partition")
        offset = F.col("msg_offset")
        merged_ranges = itertools.chain.from_iterable(
            _merge_ranges_by_partition(ranges)
        )
        predicates = (
            (partition == r.partition) & (offset >= r.start) & (offset < r.end)
            for r in merged_ranges
        )
        return self.read(spark).filter(any_of(predicates))

    def stream(
        self,
        spark: SparkSession,
        starting: str = "earliest",
        per_increment: int | None = None,
        bookmark: str | None = None,
    ) -> DataFrame:
        """Stream from the ``earliest`` or ``latest`` offsets, at most ``per_increment`` files per micro-batch.

        The first call with a ``bookmark`` saves the starting offset in that directory, and later calls reuse it.
        """
        folder = Folder(spark, self.path)
        folder.create()
        saved = Folder(spark, bookmark).names() if bookmark else []
        start = (
            saved[0]
            if saved
            else (
                starting
                if starting == "earliest"
                else str(self._next_offset(spark, folder))
            )
        )
        if bookmark and not saved:
            Folder(spark, f"{bookmark}/{start}").create()
        records = stream_files(
            spark, self.path, schemas.MESSAGES, per_increment, self.options
        )
        return (
            records
            if start == "earliest"
            else records.filter(F.col("msg_offset") >= int(start))
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append ``msg_key`` and ``msg_value``. Publishing the same ``delivery_id`` again is a no-op."""
        spark = messages.sparkSession
        folder = Folder(spark, self.path)
        label = delivery_id or uuid.uuid4().hex
        if any(name.partition("-")[2] == label for name in self._deliveries(folder)):
            return
        first_offset = self._next_offset(spark, folder)
        records = messages.select(
            (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
            F.pmod(
                F.hash(F.coalesce("msg_key", "msg_value")), F.lit(self.partitions)
            ).alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            from_instant(F.current_timestamp()).alias("msg_ts"),
            F.lit(0).alias("msg_ts_type"),
            "msg_key",
            "msg_value",
            F.array().cast(schemas.HEADERS).alias("headers"),
        )
        # The leading underscore hides the staging directory from readers.
        staging_dir = folder / f"_sending-{uuid.uuid4().hex}"
        records.write.parquet(staging_dir.path)
        staging_dir.rename(folder / f"{first_offset:020d}-{label}")

    def _read_options(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true", **self.options}

    def _next_offset(self, spark: SparkSession, folder: Folder) -> int:
        """Return an offset above all existing ones, scanning the latest delivery, or all files if there is none."""
        if not folder.names():
            return 0
        latest_delivery = max(self._deliveries(folder), default="")
        first_offset = int(latest_delivery.partition("-")[0] or 0)
        last_offset = (
            FolderTopic((folder / latest_delivery).path)
            .read(spark)
            .agg(F.max("msg_offset"))
            .first()[0]
        )
        return (first_offset if last_offset is None else last_offset) + 1

    @staticmethod
    def _deliveries(folder: Folder) -> list[str]:
        return [name for name in folder.names() if name.partition("-")[0].isdigit()]


Topic = KafkaTopic | FolderTopic


def open_topic(
    location: str, name: str = READINGS_TOPIC, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]``, or a ``FolderTopic`` for any other location."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(location.removeprefix(KAFKA_SCHEME), name, options or {})
    return FolderTopic(location, name, options or {})


def filter_by_send_time(
    records: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start is not None:
        records = records.filter(F.col("msg_ts") >= time_literal(start))
    if end is not None:
        records = records.filter(F.col("msg_ts") < time_literal(end))
    return records


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``schemas.MESSAGES`` schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        from_instant(F.col("timestamp")).alias("msg_ts"),
        F.col("timestampType").alias("msg_ts_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("headers").cast(schemas.HEADERS).alias("headers"),
    )


def _merge_ranges_by_partition(
    ranges: Iterable[OffsetRange],
) -> list[list[OffsetRange]]:
    """Return sorted ranges per partition, merging overlapping or adjacent ranges and dropping empty ones."""
    merged: dict[int, list[OffsetRange]] = {}
    for offset_range in sorted(r for r in ranges if r.start < r.end):
        partition_ranges = merged.setdefault(offset_range.partition, [])
        if partition_ranges and offset_range.start <= partition_ranges[-1].end:
            partition_ranges[-1] = partition_ranges[-1]._replace(
                end=max(partition_ranges[-1].end, offset_range.end)
            )
        else:
            partition_ranges.append(offset_range)
    return list(merged.values())
