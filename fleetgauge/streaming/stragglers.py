"""Capture late rows that Spark's stateful operators would otherwise drop silently."""

from __future__ import annotations

import functools
import json
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.filesystem import Folder
from fleetgauge.functions.evaluation import any_of
from fleetgauge.functions.times import to_instant
from fleetgauge.sinks.results import append_increment
from fleetgauge.streaming.runner import (
    cached,
    checkpoint_path,
    rows_path,
    start_foreach_batch,
)


def start_with_late_rows(
    df: DataFrame,
    inputs: Mapping[str, tuple[DataFrame, str]],
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append ``df`` exactly once to ``<output>/rows``, and each input's late rows to ``<output>/<name>``.

    ``inputs`` maps each late-row table name to an input stream and the event-time column of its watermark.
    """
    streams = {"rows": df, **{name: stream for name, (stream, _) in inputs.items()}}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = late_event_watermark(batch_df.sparkSession, output, batch_id)
        late_conditions = (
            to_instant(F.col(name)[time_col]) <= watermark
            for name, (_, time_col) in inputs.items()
        )
        with cached(
            batch_df.filter(F.col("rows").isNotNull() | any_of(late_conditions))
        ) as output_df:
            append_increment(
                select_stream(output_df, "rows"), rows_path(output), batch_id
            )
            for name in inputs:
                if select_stream(output_df, name).count():
                    append_increment(
                        select_stream(output_df, name), f"{output}/{name}", batch_id
                    )

    return start_foreach_batch(multiplex_streams(streams), write_batch, output, every)


def multiplex_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams so that one query can run them, wrapping each row in a struct column named after its stream."""
    wrapped_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_dfs
    )


def select_stream(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract one stream's rows from a micro-batch of :func:`multiplex_streams`."""
    return batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")


def late_event_watermark(spark: SparkSession, output: str, batch_id: int) -> Column:
    """Return the watermark at or before which stateful operators drop rows in this micro-batch.

    This is the previous micro-batch's watermark, read from the second line of its offset log entry.
    """
    watermark_ms = 0
    if batch_id:
        log_entry = Folder(spark, f"{checkpoint_path(output)}/offsets").read_text(
            str(batch_id - 1)
        )
        watermark_ms = json.loads(log_entry.splitlines()[1])["batchWatermarkMs"]
    return F.timestamp_millis(F.lit(watermark_ms))
