"""Skew-tolerant window functions over the ordered rows of each key.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and one sensor can account for a third
of the feed. A :class:`Series` splits such skewed keys into consecutive slices and runs the window per slice.
Slices exchange little data: a few overlapping rows for a bounded frame, and one partial aggregate
for a cumulative frame. Slice boundaries come from a sample, but results are exact wherever they fall.
If no key is skewed, there are no boundaries and the query plan is that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.evaluation import any_of
from fleetgauge.operators.slicing import (
    IS_BOUNDARY_COLUMN,
    SLICE_COLUMN,
    SliceBoundaries,
)
from fleetgauge.workspace import materialize


@dataclass(frozen=True)
class MergeableAggregate:
    """A window aggregate that can be computed by merging partial results from consecutive slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    subtotal: Column
    combine: Callable[[Column, Column], Column]
    restart: tuple[str, ...] = ()
    is_overall: bool = False

    def per(self, *columns: str) -> MergeableAggregate:
        """Reset the aggregate whenever one of ``columns`` changes. Each must be non-decreasing, such as a date."""
        return replace(self, restart=columns, is_overall=False)

    def overall(self) -> MergeableAggregate:
        """Aggregate over all rows of the key, including those after the current row."""
        return replace(self, restart=(), is_overall=True)


def total(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        value,
        F.sum,
        F.sum(value),
        lambda curr, prev: F.coalesce(prev + curr, curr, prev),
    )


def greatest(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.max(value), F.greatest)


@dataclass(frozen=True)
class Series:
    """Rows with a total order within each key. Chain methods to add columns, then call :meth:`to_frame`."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries | None
    is_stored: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        is_stored: bool = False,
    ) -> Series:
        """Build a series from ``df``, slicing any skewed keys. ``order`` must be unique within each key.

        Sampling scans its input twice. If ``df`` is expensive to compute, pass as ``like`` a cheaper DataFrame with
        the same keys and order values, such as the input to a deduplication. Only :meth:`nearby` requires
        all of those values in ``like`` to exist in ``df``. Set ``is_stored`` if ``df`` is cheap to read again.
        """
        boundaries = SliceBoundaries(df if like is None else like, keys, order)
        return cls(
            boundaries.number(df) if boundaries else df,
            tuple(keys),
            tuple(order),
            boundaries,
            is_stored,
        )

    @classmethod
    def apart(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        transform: Callable[[Series], DataFrame],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Apply a per-key ``transform`` separately to skewed and non-skewed keys, and union the results.

        Slices are reshuffled at every step. This scans ``df`` twice, but lets the non-skewed keys
        go through a whole chain of steps with a single shuffle.
        """
        boundaries = SliceBoundaries(df if like is None else like, keys, order)
        keys = tuple(keys)
        order = tuple(order)
        if not boundaries:
            return transform(cls(df, keys, order, None))
        unsliced = cls(df.filter(~boundaries.is_cut_key()), keys, order, None)
        sliced = cls(
            boundaries.number(df.filter(boundaries.is_cut_key())),
            keys,
            order,
            boundaries,
        )
        return transform(unsliced).unionByName(transform(sliced))

    def to_frame(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN, IS_BOUNDARY_COLUMN)

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def keeping(self, *columns: str) -> Series:
        """Select only the keys, the order columns and ``columns``, so :meth:`running` materializes less data."""
        slice_columns = [IS_BOUNDARY_COLUMN, SLICE_COLUMN] if self.cuts else []
        return replace(
            self,
            rows=self.rows.select(*self.keys, *self.order, *slice_columns, *columns),
        )

    def latest(self, value: Column) -> MergeableAggregate:
        """Return an aggregate for the last non-null ``value``."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return MergeableAggregate(
            value,
            lambda values: F.last(values, ignorenulls=True),
            last_in_slice,
            F.coalesce,
        )

    def nearby(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Add window columns whose frames span at most ``before`` preceding and ``after`` following rows."""
        window_columns = dict(build_columns(self._per_slice().orderBy(*self.order)))
        if not self.cuts:
            return self.with_columns(window_columns)
        replicated = self.rows.withColumn("_own", F.col(SLICE_COLUMN))
        replicated = replicated.withColumn(
            SLICE_COLUMN, F.explode(self.cuts.slices_in_reach(before, after))
        )
        result = (
            replicated.withColumns(window_columns)
            .filter(F.col(SLICE_COLUMN) == F.col("_own"))
            .drop("_own")
        )
        return replace(self, rows=result, is_stored=False)

    def running(self, aggregates: Mapping[str, MergeableAggregate]) -> Series:
        """Add cumulative aggregates per key, up to and including the current row unless they specify another frame.

        When keys are sliced, the windows and the partial aggregates both read the input, so it is materialized once.
        """
        source = (
            materialize(self.rows) if self.cuts and not self.is_stored else self.rows
        )
        df = source.withColumns(
            {name: self._within_slice(agg) for name, agg in aggregates.items()}
        )
        for restart in (
            dict.fromkeys(agg.restart for agg in aggregates.values())
            if self.cuts
            else ()
        ):
            group_aggregates = {
                name: agg for name, agg in aggregates.items() if agg.restart == restart
            }
            df = self._carry(df, source, group_aggregates, [*self.keys, *restart])
        return replace(self, rows=df, is_stored=False)

    def _per_slice(self, restart: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(
            *self.keys,
            *([IS_BOUNDARY_COLUMN, SLICE_COLUMN] if self.cuts else []),
            *restart,
        )

    def _within_slice(self, agg: MergeableAggregate) -> Column:
        frame_end = Window.unboundedFollowing if agg.is_overall else Window.currentRow
        frame = (
            self._per_slice(agg.restart)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return agg.aggregate(agg.value).over(frame)

    @staticmethod
    def _carry(
        df: DataFrame,
        source: DataFrame,
        aggregates: Mapping[str, MergeableAggregate],
        keys: Sequence[str],
    ) -> DataFrame:
        """Merge each slice's aggregates with the partial aggregates of the other slices in its group."""

        def aggregate_across_slices(name: str, agg: MergeableAggregate) -> Column:
            frame_end = Window.unboundedFollowing if agg.is_overall else -1
            frame = (
                Window.partitionBy(*keys)
                .orderBy(SLICE_COLUMN)
                .rowsBetween(Window.unboundedPreceding, frame_end)
            )
            return agg.aggregate(F.col(name)).over(frame).alias(name)

        def merge_partials(name: str, agg: MergeableAggregate) -> Column:
            slice_value = F.col(name)
            carried_value = F.col("_carried")[name]
            return (
                F.coalesce(carried_value, slice_value)
                if agg.is_overall
                else agg.combine(slice_value, carried_value)
            )

        partials = source.filter(IS_BOUNDARY_COLUMN).groupBy(*keys, SLICE_COLUMN)
        partials = partials.agg(
            *(agg.subtotal.alias(name) for name, agg in aggregates.items())
        )
        combined = F.struct(
            *(aggregate_across_slices(name, agg) for name, agg in aggregates.items())
        )
        carryover = partials.select(
            F.struct(*keys, SLICE_COLUMN).alias("_target"), combined.alias("_carried")
        )
        carryover = carryover.filter(
            any_of(F.col("_carried")[name].isNotNull() for name in aggregates)
        )
        # Safe to broadcast: one row per slice of a skewed key, so at most 2 * MAX_SLICES rows.
        df = df.join(
            F.broadcast(carryover),
            F.struct(*keys, SLICE_COLUMN) == F.col("_target"),
            "left",
        )
        df = df.withColumns(
            {name: merge_partials(name, agg) for name, agg in aggregates.items()}
        )
        return df.drop("_target", "_carried")
