"""Start streaming queries that can be stopped and resumed without data loss or duplicates.

A query keeps its checkpoint and tables under one ``output`` directory. With a trigger interval (``every``) it
runs until stopped; without one, it processes the available data and terminates, which suits scheduled runs.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.functions.times import format_duration
from fleetgauge.session import configured
from fleetgauge.sinks.changelog import ChangeLog, newest

# Merge session windows within each partition, so that hot keys are pre-aggregated before the shuffle.
_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_START_LOCK = threading.RLock()


def checkpoint_path(output: str) -> str:
    return f"{output}/checkpoint"


def rows_path(output: str) -> str:
    return f"{output}/rows"


def start_appending(
    rows: DataFrame, output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append every row exactly once to the Parquet table ``<output>/rows``."""
    writer = rows.writeStream.format("parquet").option("path", rows_path(output))
    return _start(rows.sparkSession, writer, output, every)


def start_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with the rows and ID of each micro-batch.

    After a failure the last micro-batch is retried with the same ID, so ``process_batch`` must be idempotent.
    """
    return _start(
        rows.sparkSession, rows.writeStream.foreachBatch(process_batch), output, every
    )


def start_updating(
    agg_df: DataFrame, keys: Sequence[str], output: str, every: timedelta | None = None
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending the changed rows to its :func:`updated_table`."""
    table = updated_table(agg_df, keys, output)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A retried micro-batch must still be evaluated for the state store to advance.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            table.append(updates_df, batch_id)

    return _start(
        agg_df.sparkSession,
        agg_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output,
        every,
    )


def updated_table(agg_df: DataFrame, keys: Sequence[str], output: str) -> ChangeLog:
    """Return the table ``<output>/rows``, which holds the latest row of ``agg_df`` for each key."""
    return ChangeLog(
        agg_df.sparkSession, rows_path(output), agg_df.schema, newest(keys)
    )


def stop_when_caught_up(query: StreamingQuery) -> None:
    """Stop a running query once it has processed all data that arrived before this call."""
    try:
        # Wait twice: the first call may return after a source poll that began before the last rows arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions lost by an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to queries started in the ``with`` block, without affecting those started by other threads."""
    with _START_LOCK, configured(spark, settings):
        yield


def _start(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: timedelta | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_duration(every)}
    )
    with starting_with(spark, _SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_path(output))
            .trigger(**trigger)
            .start()
        )
