"""Stream-stream interval joins with bounded state."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.evaluation import all_of, any_of
from fleetgauge.functions.times import MICROSECOND, epoch_micros, from_epoch
from fleetgauge.operators.joins import STREAM_SALTS
from fleetgauge.sinks.results import append_increment, read_stored
from fleetgauge.sources.files import write_files
from fleetgauge.streaming.runner import rows_path, start_foreach_batch
from fleetgauge.streaming.stragglers import select_stream, multiplex_streams
from fleetgauge.streaming.windows import with_horizon


class TimedStream(NamedTuple):
    """A stream with its ID column name, event-time column name and watermark delay."""

    rows: DataFrame
    row_id: str
    time: str
    delay: timedelta


def join_preceding(
    anchors: TimedStream, events: TimedStream, join_key: str, lookback: timedelta
) -> DataFrame:
    """Join each anchor to the events with the same key in ``[time - lookback, time]``, deduplicating the pairs.

    Spark compares a new row with all state rows for its join key in a single task. To limit skew, the key is
    extended with a time bucket and a salt: each event gets one of each, and the smaller anchor side is replicated.
    Batch joins need no salt, since Spark splits their skewed partitions automatically.
    """

    def time_bucket(side: TimedStream) -> Column:
        return F.floor(epoch_micros(F.col(side.time)) / (lookback // MICROSECOND))

    if not (anchors.rows.isStreaming or events.rows.isStreaming):
        left = anchors.rows.withColumn(
            "_period",
            F.explode(F.array(time_bucket(anchors) - 1, time_bucket(anchors))),
        )
        pairs = left.join(
            events.rows.withColumn("_period", time_bucket(events)),
            [join_key, "_period"],
        ).drop("_period")
        in_lookback = F.col(events.time).between(
            F.col(anchors.time) - F.lit(lookback), F.col(anchors.time)
        )
        return pairs.filter(in_lookback).dropDuplicates(
            [anchors.row_id, events.row_id, events.time]
        )

    left = (
        with_horizon(
            anchors.rows.dropna(subset=[join_key, anchors.time]),
            anchors.time,
            anchors.delay,
            "_anchor_time",
        )
        .withColumn(
            "_period",
            F.explode(F.array(time_bucket(anchors) - 1, time_bucket(anchors))),
        )
        .withColumn("_salt", F.explode(F.lit(list(range(STREAM_SALTS)))))
    )
    right = (
        with_horizon(
            events.rows.dropna(subset=[join_key, events.time]),
            events.time,
            events.delay,
            "_event_time",
        )
        .withColumn("_period", time_bucket(events))
        .withColumn("_salt", F.pmod(F.hash(events.row_id), F.lit(STREAM_SALTS)))
    )
    in_lookback = F.col("_event_time").between(
        F.col("_anchor_time") - F.lit(lookback), F.col("_anchor_time")
    )
    pairs = (
        left.join(right, [join_key, "_period", "_salt"])
        .filter(in_lookback)
        .drop("_period", "_salt", "_anchor_time")
    )
    # Far fewer rows match than arrive, so deduplicating after the join is cheaper than before it.
    return pairs.dropDuplicates([anchors.row_id, events.row_id, "_event_time"]).drop(
        "_event_time"
    )


def start_interval_join(
    sides: Mapping[str, TimedStream],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    join_key: str,
    lookback: timedelta,
    output: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Join two streams with ``join_fn``, built on :func:`join_preceding`, and append to ``<output>/rows`` exactly once.

    ``sides`` holds the anchors and then the events, each keyed by the name of its late-row table. A row is late
    if it is at or before the watermark: the minimum, over both sides, of the latest event time minus the delay.

    Spark's state store would load every row of a micro-batch before evicting any. Instead, each micro-batch runs
    as a batch join, and the state is a table of only the rows that can still match afterwards.
    State writes alternate between two directories, so a retried micro-batch can still read the previous state.
    """
    anchors, events = sides.values()
    event_times = {name: F.col(name)[side.time] for name, side in sides.items()}
    keyed_times = [
        F.when(F.col(name)[join_key].isNotNull(), ts)
        for name, ts in event_times.items()
    ]
    is_new = F.col("_is_new")

    def compute_watermark(condition: Column) -> Column:
        side_watermarks = [
            F.max(F.when(condition, ts)) - F.lit(side.delay)
            for ts, side in zip(keyed_times, sides.values())
        ]
        return F.when(
            all_of(watermark.isNotNull() for watermark in side_watermarks),
            F.least(*side_watermarks),
        )

    def join_sides(df: DataFrame) -> DataFrame:
        pairs = join_fn(*(select_stream(df, name) for name in sides))
        return pairs.withColumn(
            "_pair", F.struct(anchors.row_id, events.row_id, events.time)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_path, next_state_path = (
            f"{output}/state-{'odd' if i & 1 else 'even'}"
            for i in (batch_id - 1, batch_id)
        )
        state_df = read_stored(batch_df.sparkSession, prev_state_path, batch_df.schema)
        union_df = batch_df.withColumn("_is_new", F.lit(True)).unionByName(
            state_df.withColumn("_is_new", F.lit(False))
        )
        watermarks = [compute_watermark(~is_new), compute_watermark(F.lit(True))]
        late_flags = [
            (F.min(F.when(is_new, ts)) <= watermarks[0]).alias(name)
            for name, ts in event_times.items()
        ]
        stats = union_df.agg(*map(epoch_micros, watermarks), *late_flags).first()
        prev_watermark, next_watermark = (
            from_epoch(F.lit(micros).cast("bigint"), MICROSECOND)
            for micros in stats[:2]
        )
        for name, ts in event_times.items():
            if stats[name]:
                append_increment(
                    select_stream(batch_df.filter(ts <= prev_watermark), name),
                    f"{output}/{name}",
                    batch_id,
                )

        union_df = union_df.filter(
            ~is_new
            | prev_watermark.isNull()
            | any_of(ts > prev_watermark for ts in event_times.values())
        )
        new_pairs = (
            join_sides(union_df)
            .join(join_sides(state_df), "_pair", "left_anti")
            .drop("_pair")
        )
        append_increment(new_pairs, rows_path(output), batch_id)

        eviction_cutoffs = (next_watermark, next_watermark - F.lit(lookback))
        can_match = any_of(
            ts >= F.coalesce(cutoff, ts)
            for ts, cutoff in zip(keyed_times, eviction_cutoffs)
        )
        write_files(union_df.filter(can_match).drop("_is_new"), next_state_path)

    return start_foreach_batch(
        multiplex_streams({name: side.rows for name, side in sides.items()}),
        process_batch,
        output,
        every,
    )
