"""Per-key hysteresis alarms, evaluated in event-time order rather than arrival order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.times import time_literal
from fleetgauge.operators.cleaning import last_per_key
from fleetgauge.operators.series import Series
from fleetgauge.sinks.results import increment_path, read_stored, store_result
from fleetgauge.sources.files import write_files
from fleetgauge.streaming.runner import cached, rows_path, start_foreach_batch


@dataclass(frozen=True)
class HysteresisAlarm:
    """An alarm that is ``raised`` when ``column`` exceeds ``on_above`` and ``cleared`` below ``off_below``."""

    key: str
    time: str
    row_id: str
    column: str
    on_above: float
    off_below: float

    def transitions(self, df: DataFrame) -> DataFrame:
        """Return the rows of a batch DataFrame that change their key's alarm state, with a ``transition`` column.

        Alarms start cleared. Values between the thresholds have no effect, so a row is a transition if and
        only if its target state differs from that of the previous row outside the thresholds.
        """
        candidates = df.withColumn("transition", self._wanted_state()).filter(
            F.col("transition").isNotNull()
        )
        series = Series.of(
            candidates.distinct(), [self.key], [self.time, self.row_id], like=candidates
        )
        lagged = series.nearby(
            lambda window: {
                "_was": F.lag("transition", default="cleared").over(window)
            },
            before=1,
        )
        return (
            lagged.to_frame().filter(F.col("transition") != F.col("_was")).drop("_was")
        )

    def start(
        self,
        df: DataFrame,
        delay: timedelta,
        output: str,
        interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start a query that appends each transition to ``<output>/rows`` once the watermark has passed it.

        The watermark is the maximum event time seen so far minus ``delay``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self._advance(batch_df, batch_id, delay, output)

        return start_foreach_batch(df, process_batch, output, interval)

    def _advance(
        self, batch_df: DataFrame, batch_id: int, delay: timedelta, output: str
    ) -> None:
        """Write the transitions finalized by a micro-batch, dropping late rows older than the previous watermark.

        A stateful operator would process all rows of a hot key in one task. State is instead kept in a
        table holding the pending rows and the row that raised each active alarm. Micro-batches alternate
        between two state directories, so a retried batch can still read the previous state.
        """
        prev_path, next_path = (
            f"{output}/state-{'odd' if i & 1 else 'even'}"
            for i in (batch_id - 1, batch_id)
        )
        incoming = batch_df.withColumn("transition", F.lit(None).cast("string"))
        state = read_stored(batch_df.sparkSession, prev_path, incoming.schema)
        combined = incoming.withColumn("_is_new", F.lit(True)).unionByName(
            state.withColumn("_is_new", F.lit(False))
        )
        event_time = F.col(self.time)
        is_new = F.col("_is_new")
        max_time, prev_max_time = combined.agg(
            F.max(event_time), F.max(F.when(~is_new, event_time))
        ).first()
        if max_time is None:
            return
        if prev_max_time is not None:
            combined = combined.filter(
                ~is_new | (event_time >= time_literal(prev_max_time - delay))
            )
        is_final = event_time < time_literal(max_time - delay)

        final_df = combined.filter(is_final).select(
            *batch_df.columns, F.col("transition").isNotNull().alias("_reported")
        )
        transitions = (
            self.transitions(final_df).filter(~F.col("_reported")).drop("_reported")
        )
        transitions = store_result(
            transitions, increment_path(rows_path(output), batch_id)
        )

        emitted = state.filter(F.col("transition").isNotNull()).unionByName(transitions)
        active = last_per_key(emitted, [self.key], [self.time, self.row_id]).filter(
            F.col("transition") == "raised"
        )
        write_files(
            combined.filter(~is_final).drop("_is_new").unionByName(active), next_path
        )

    def _wanted_state(self) -> Column:
        value = F.col(self.column)
        return F.when(value > self.on_above, "raised").when(
            value < self.off_below, "cleared"
        )
