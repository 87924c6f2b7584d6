"""End-to-end pipeline in a single job: producer, streaming capture and batch analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.readings import temperature_stats
from fleetgauge.plans.feed.consumer import read_captured, start_capture
from fleetgauge.plans.feed.producer import run_producer
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import store_result
from fleetgauge.sources import schemas
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.workspace import new_run_dir

N_PUBLISH_BATCHES = 2


def publish_consume_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive in batches, capture the topic after each, and aggregate the readings by day and status."""
    topic = FolderTopic.new(spark)
    output = new_run_dir(spark, "flow")
    for batch in Fleet(spark, data_dir).arrivals().periods(N_PUBLISH_BATCHES):
        run_producer(batch, topic)
        start_capture(
            topic.stream(spark), output, payload=schemas.READINGS
        ).awaitTermination()
    return run_status_analysis(read_captured(spark, output, schemas.READINGS), output)


def run_status_analysis(captured: DataFrame, output: str) -> DataFrame:
    """Deduplicate the readings and overwrite ``<output>/analysis`` with one summary row per date and status."""
    readings = captured.select(
        "reading_id", "sensor_id", "event_ts", "temperature", "status"
    ).distinct()
    analysis = readings.groupBy(
        F.to_date("event_ts").alias("event_date"), "status"
    ).agg(
        F.count("*").alias("n"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        *temperature_stats("avg"),
    )
    return store_result(analysis, f"{output}/analysis")
