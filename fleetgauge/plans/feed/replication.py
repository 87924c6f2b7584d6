"""Table replication over a topic: publishing rows as a batch or stream and rebuilding the table from the messages."""

from __future__ import annotations

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from fleetgauge.plans.feed.consumer import start_consumer
from fleetgauge.plans.feed.messages import MESSAGE_ORDER
from fleetgauge.plans.feed.producer import run_producer, start_producer
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.changelog import ChangeLog, newest
from fleetgauge.sources import schemas
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.streaming.replay import ReplaySource, replay
from fleetgauge.workspace import new_run_dir


def replicate_tables_over_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sensors and sites as batches and inspections as a stream, then rebuild each from its topic alone."""
    fleet = Fleet(spark, data_dir)
    output = new_run_dir(spark, "replication")
    replicas = []
    for name in ("sensors", "sites", "inspections"):
        table = fleet.table(name)
        topic = FolderTopic.new(spark, name)
        producer_options = {"topic": topic, "key": table.columns[0], "keep_nulls": True}
        if name == "inspections":
            start_query = functools.partial(
                start_producer, output=f"{output}/producer", **producer_options
            )
            replay(start_query, ReplaySource(table, "inspected_ts"))
        else:
            run_producer(table, **producer_options)
        start_replica(
            topic.stream(spark), table.schema, f"{output}/{name}"
        ).awaitTermination()
        replicas.append(read_replica(spark, table.schema, f"{output}/{name}"))
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), replicas
    )


def start_replica(
    records: DataFrame, schema: StructType, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the latest row of ``schema`` per message key in ``<output>/replica``, so redelivery is idempotent."""
    table = _replica_table(records.sparkSession, schema, output)
    keyed = records.withColumn("_key", F.col("msg_key").cast("string"))
    return start_consumer(
        keyed, table.append, output, every, schema, required=(), keep=["topic", "_key"]
    )


def read_replica(spark: SparkSession, schema: StructType, output: str) -> DataFrame:
    """Return the replicated rows with their ``topic`` and their ``msg_key`` as a string."""
    return (
        _replica_table(spark, schema, output)
        .read()
        .drop(*MESSAGE_ORDER)
        .withColumnRenamed("_key", "msg_key")
    )


def _replica_table(spark: SparkSession, schema: StructType, output: str) -> ChangeLog:
    key_schema = schemas.build_schema(topic=StringType(), _key=StringType())
    version_schema = schemas.select_fields(schemas.MESSAGES, *MESSAGE_ORDER)
    table_schema = StructType([*key_schema, *schema, *version_schema])
    return ChangeLog(
        spark,
        f"{output}/replica",
        table_schema,
        newest(key_schema.names, MESSAGE_ORDER),
    )
