"""Record per-micro-batch metrics while a streaming query runs."""

from __future__ import annotations

import logging
import queue
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)
from pyspark.sql.types import LongType, TimestampNTZType

from fleetgauge.sinks.changelog import ChangeLog
from fleetgauge.sinks.results import INCREMENT_COLUMN
from fleetgauge.sources import schemas
from fleetgauge.streaming.windows import reported_horizon

log = logging.getLogger(__name__)

PROGRESS_METRICS_SCHEMA = schemas.build_schema(
    n_input_rows=LongType(),
    horizon_ts=TimestampNTZType(),
    n_state_rows=LongType(),
    state_bytes=LongType(),
    n_dropped_late=LongType(),
    duration_ms=LongType(),
)

# How long to wait for a terminated query's final events. An overloaded listener bus may drop them.
_TIMEOUT_SECONDS = 30


def run_monitored(
    spark: SparkSession, start_query: Callable[[], StreamingQuery], output: str
) -> StreamingQuery:
    """Run a query to termination, logging metrics and appending them to ``<output>/progress`` after each micro-batch."""
    listener = _ProgressListener()
    progress_table = _table(spark, output)
    spark.streams.addListener(listener)
    try:
        query = start_query()
        for progress in listener.increments_of(query):
            metrics = _extract_metrics(progress)
            log.info(
                " ".join(
                    f"{name}={value}"
                    for name, value in {
                        INCREMENT_COLUMN: progress.batchId,
                        **metrics,
                    }.items()
                )
            )
            arrow_table = pa.Table.from_pylist(
                [metrics], to_arrow_schema(PROGRESS_METRICS_SCHEMA)
            )
            progress_table.append(
                spark.createDataFrame(arrow_table, PROGRESS_METRICS_SCHEMA),
                progress.batchId,
            )
    finally:
        spark.streams.removeListener(listener)
    query.awaitTermination()
    return query


def progress_report(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per micro-batch recorded by :func:`run_monitored`, across all runs.

    ``horizon_ts`` is the watermark in effect for the micro-batch, or null until one is set. Spark
    counts ``n_dropped_late`` at the stateful operator, so for a windowed aggregation it counts
    partial aggregates, each of which may represent several input rows.
    """
    return (
        _table(spark, output)
        .changes()
        .select(INCREMENT_COLUMN, *PROGRESS_METRICS_SCHEMA.names)
    )


class _ProgressListener(StreamingQueryListener):
    """Queues events for the waiting thread, so that writing them never blocks Spark's listener bus."""

    def __init__(self) -> None:
        self._events = queue.SimpleQueue()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing, as there are no metrics to record yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        # Idle triggers also report progress; skip them.
        if "addBatch" in event.progress.durationMs:
            self._events.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._events.put((str(event.runId), None))

    def increments_of(self, query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
        while True:
            was_terminated = not query.isActive
            try:
                run_id, progress = self._events.get(timeout=_TIMEOUT_SECONDS)
            except queue.Empty:
                if was_terminated:
                    return
                continue
            if run_id == query.runId:
                if progress is None:
                    return
                yield progress


def _table(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, f"{output}/progress", PROGRESS_METRICS_SCHEMA)


def _extract_metrics(progress: StreamingQueryProgress) -> dict[str, object]:
    watermark = progress.eventTime.get("watermark")
    return {
        "n_input_rows": progress.numInputRows,
        "horizon_ts": reported_horizon(watermark) if watermark else None,
        "n_state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "state_bytes": sum(
            operator.memoryUsedBytes for operator in progress.stateOperators
        ),
        "n_dropped_late": sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ),
        "duration_ms": progress.durationMs["triggerExecution"],
    }
