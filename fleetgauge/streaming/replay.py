"""Replay stored tables in time order to backfill an incremental or streaming job."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.filesystem import Folder
from fleetgauge.functions.times import EPOCH, time_literal
from fleetgauge.session import (
    configured,
    parallelism,
    partition_settings_for,
    task_rows,
)
from fleetgauge.sinks.results import read_stored
from fleetgauge.sources.files import spread, stream_files
from fleetgauge.streaming.runner import (
    rows_path,
    start_appending,
    start_updating,
    starting_with,
    updated_table,
)
from fleetgauge.workspace import new_run_dir, get_shared_dir

MIN_PERIODS = 3
# A micro-batch may be cached, so a large table is split into enough periods to keep each near this size.
ROWS_PER_PERIOD_AND_TASK = 2_000_000
# An input split may hold this multiple of the target rows per task before rewriting the table is worthwhile.
_SPLIT_TOLERANCE = 3

_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


class ReplaySource(NamedTuple):
    """A stored table and the ``timestamp_ntz`` column that defines its arrival order."""

    table: DataFrame
    time: str

    def period_ends(self, n_periods: int | None = None) -> list[datetime]:
        """Return the inclusive ends of equal-length periods covering the table, by default as many as its size needs."""
        min_ts, max_ts, n_rows = self.table.agg(
            F.min(self.time), F.max(self.time), F.count("*")
        ).first()
        n_periods = n_periods or max(
            MIN_PERIODS,
            n_rows // (ROWS_PER_PERIOD_AND_TASK * parallelism(self.table.sparkSession)),
        )
        if min_ts is None:
            return [EPOCH] * n_periods
        return [
            min_ts + (max_ts - min_ts) * step // n_periods
            for step in range(1, n_periods + 1)
        ]

    def periods(self, n_periods: int | None = None) -> list[DataFrame]:
        """Return one DataFrame per period, using predicate pushdown. Null timestamps go in the first period."""
        ts = F.col(self.time)
        ends = list(map(time_literal, self.period_ends(n_periods)))
        range_filters = (
            (ts > start) & (ts <= end) for start, end in itertools.pairwise(ends)
        )
        return [
            self.table.filter(condition)
            for condition in (ts.isNull() | (ts <= ends[0]), *range_filters)
        ]


def replay(
    start: Callable[..., StreamingQuery],
    *sources: ReplaySource,
    periods: int | None = None,
    start_last: Callable[..., StreamingQuery] | None = None,
) -> None:
    """Run a streaming query over ``sources``. The last source determines the number of periods.

    For each period, its rows are added to the streams and ``start(*streams)`` runs until it has
    caught up. The query therefore resumes from its checkpoint each time and never sees a partial
    period, which would advance its watermark past the remaining files. ``start_last`` replaces
    ``start`` in the final period, for queries that need to handle the end of input.

    The number of tasks, and hence of state partitions, is sized for the largest period.
    """
    spark = sources[0].table.sparkSession
    last_source_ends = sources[-1].period_ends(periods)
    ends_by_source = [
        *(source.period_ends(len(last_source_ends)) for source in sources[:-1]),
        last_source_ends,
    ]
    with Folder(spark, get_shared_dir(spark)).staging("replay") as folder:
        staging_areas = [
            _ReplayStagingArea(source, ends_by_source[i], folder / str(i))
            for i, source in enumerate(sources)
        ]
        partition_settings = partition_settings_for(
            spark, sum(area.largest_period() for area in staging_areas)
        )
        for period in range(len(last_source_ends)):
            is_last = period == len(last_source_ends) - 1
            for area in staging_areas:
                area.deliver(period)
            # File splits follow the session's settings while the query runs, not those in effect when it started.
            with configured(spark, partition_settings):
                # Results finalized by one period are emitted with the next, so only the last needs a no-data batch.
                with starting_with(spark, {_NO_DATA_BATCHES_SETTING: str(is_last)}):
                    query = (start_last if start_last and is_last else start)(
                        *(area.stream for area in staging_areas)
                    )
                query.awaitTermination()


def replay_appending(
    transform: Callable[..., DataFrame],
    *sources: ReplaySource,
    last: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Replay ``sources`` through ``transform`` (or ``last`` in the final period) into a new table and return it."""
    spark = sources[0].table.sparkSession
    output, streams = new_run_dir(spark, "stream"), {}

    def start_query(
        transform_fn: Callable[..., DataFrame], *inputs: DataFrame
    ) -> StreamingQuery:
        if transform_fn not in streams:
            streams[transform_fn] = transform_fn(*inputs)
        return start_appending(streams[transform_fn], output)

    replay(
        partial(start_query, transform),
        *sources,
        start_last=partial(start_query, last or transform),
    )
    return read_stored(spark, rows_path(output), streams[transform].schema)


def replay_updating(
    transform: Callable[..., DataFrame], keys: Sequence[str], source: ReplaySource
) -> DataFrame:
    """Replay ``source`` through the aggregation ``transform`` into a new table and return the latest row per key."""
    output = new_run_dir(source.table.sparkSession, "stream")
    replay(lambda df: start_updating(transform(df), keys, output), source)
    return updated_table(transform(source.table), keys, output).read()


def _small_file_writer(df: DataFrame) -> DataFrameWriter:
    # A file is usually a single row group, which can't be split across tasks.
    return df.write.option("maxRecordsPerFile", task_rows(df.sparkSession))


@contextmanager
def _in_small_splits(table: DataFrame, folder: Folder) -> Iterator[DataFrame]:
    """Yield ``table`` in partitions small enough to sort, for the duration of a ``with`` block.

    A table with large row groups is first rewritten as small files. Unlike a shuffle, this buffers no partition in memory.
    """
    spark = table.sparkSession
    n_rows = table.count()
    max_split_rows = _SPLIT_TOLERANCE * task_rows(spark)
    with configured(spark, partition_settings_for(spark, n_rows)):
        if (
            n_rows <= max_split_rows
            or _max_group_size(table, F.spark_partition_id()) <= max_split_rows
        ):
            yield table
        else:
            with folder.staging("split") as staging_dir:
                path = (staging_dir / "rows").path
                _small_file_writer(table).parquet(path)
                yield read_stored(spark, path, table.schema)


def _max_group_size(df: DataFrame, key: Column | str) -> int:
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


class _ReplayStagingArea:
    """Stages a table partitioned by period, then moves one partition at a time into a streaming source directory."""

    def __init__(
        self, source: ReplaySource, period_ends: Sequence[datetime], folder: Folder
    ):
        table = source.table
        self._waiting = folder / "waiting"
        self._arrived = folder / "arrived"
        ts = F.col(source.time)
        period = F.when(ts.isNull(), 0)
        for i, end in enumerate(period_ends):
            period = period.when(ts <= time_literal(end), i)
        with _in_small_splits(table, folder) as df:
            _small_file_writer(spread(df).withColumn("_period", period)).partitionBy(
                "_period"
            ).parquet(self._waiting.path)
        self._arrived.create()
        self.stream = stream_files(table.sparkSession, self._arrived.path, table.schema)

    def largest_period(self) -> int:
        """Return the row count of the largest pending period."""
        pending_df = read_stored(
            self.stream.sparkSession, self._waiting.path, "_period int"
        )
        return _max_group_size(pending_df, "_period")

    def deliver(self, period: int) -> None:
        partition_dir = self._waiting / f"_period={period}"
        if partition_dir.exists():
            partition_dir.rename(self._arrived / str(period))
