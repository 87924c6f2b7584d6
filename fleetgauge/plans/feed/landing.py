"""Exactly-once ingestion of raw logger files from a landing directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.cleaning import quarantine
from fleetgauge.plans.cleaning.logger_lines import parse_logger_lines
from fleetgauge.sinks.results import append_increment, read_stored
from fleetgauge.sources.logger_files import number_lines, stream_logger_files
from fleetgauge.streaming.runner import cached, start_foreach_batch

MANIFEST_SCHEMA = "file_id bigint, n_loaded bigint, n_rejected bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"


def start_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append new files' lines to ``readings`` or ``quarantine`` under ``output`` and record the files in ``manifest``.

    A line is loaded if it has five fields, a sensor ID and a timestamp. Measurements are not validated.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch)
        with cached(parse_logger_lines(lines, check_measures=False)) as parsed:
            valid, invalid = quarantine(parsed)
            append_increment(valid.drop("line_text"), f"{output}/readings", batch_id)
            append_increment(
                invalid.select(*lines.columns, "reason"),
                f"{output}/quarantine",
                batch_id,
            )
            append_increment(
                _build_manifest(lines, parsed), f"{output}/manifest", batch_id
            )

    return start_foreach_batch(
        stream_logger_files(spark, landing_dir, files_per_batch),
        process_batch,
        output,
        every,
    )


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per ingested file, even if its parts arrived in different micro-batches."""
    return (
        read_stored(spark, f"{output}/manifest", MANIFEST_SCHEMA)
        .groupBy("file_id")
        .agg(
            F.sum("n_loaded").alias("n_loaded"),
            F.sum("n_rejected").alias("n_rejected"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def _build_manifest(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    valid_event_ts = F.when(F.col("reason").isNull(), F.col("event_ts"))
    headers = lines.filter(F.col("line_no") == 1).select("file_id")
    return (
        parsed.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count(valid_event_ts).alias("n_loaded"),
            F.count("reason").alias("n_rejected"),
            F.min(valid_event_ts).alias("first_ts"),
            F.max(valid_event_ts).alias("last_ts"),
        )
    )
