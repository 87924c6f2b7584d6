"""Range-partition the ordered rows of skewed keys into consecutive slices of roughly equal size."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.session import parallelism, slice_rows
from fleetgauge.sources.files import FORMAT_OPTIONS

# These cap the sample used to choose slice boundaries, and therefore all data collected or broadcast for slicing.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20

# Slices are hash-partitioned across tasks, so balancing the load takes many more slices than tasks.
SLICES_PER_TASK = 16

SLICE_COLUMN = "_slice"
IS_BOUNDARY_COLUMN = "_is_cut"


class SliceBoundaries:
    """The start positions of slices; falsy if no key needs slicing.

    A row's position is its key hash followed by its order columns. Every twentieth position in a
    sorted sample becomes a boundary, so even rows with the same timestamp can be split across slices.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        # xxhash64 skips nulls, so include a null indicator for each key column.
        self._key = F.xxhash64(F.struct(*keys, *map(F.isnull, keys)))
        self._order = order
        self._position = F.struct(self._key.alias("_key"), *order)
        positions = rows.select(self._position.alias("position"))
        self._array_type = ArrayType(positions.schema["position"].dataType)
        self._sampled = _sample_by_key(positions)
        self._cuts = [
            (key, index)
            for key, samples in self._sampled.items()
            for index in range(
                SAMPLES_PER_SLICE, len(samples) - SAMPLES_PER_SLICE, SAMPLES_PER_SLICE
            )
        ]

    def __len__(self) -> int:
        return len(self._cuts)

    def is_cut_key(self) -> Column:
        return self._key.isin({key for key, _ in self._cuts})

    def number(self, rows: DataFrame) -> DataFrame:
        """Flag the rows of sliced keys in ``IS_BOUNDARY_COLUMN`` and add their slice index as ``SLICE_COLUMN``.

        The index is the number of boundaries at or before the row, found by a fast, unrolled binary search on
        the key and the first order column. Only rows that tie with a boundary on both fall back to a slower
        search on the full position.
        """
        boundaries = self._positions()
        slice_index = F.col(SLICE_COLUMN)
        order_value = F.col(self._order[0])
        key = F.col("_key")
        bound_keys = boundaries["_key"]
        bound_values = boundaries[self._order[0]]
        strides = [2**power for power in reversed(range(len(self).bit_length()))]

        rows = rows.withColumn("_key", F.when(self.is_cut_key(), self._key))
        rows = rows.withColumns(
            {IS_BOUNDARY_COLUMN: key.isNotNull(), SLICE_COLUMN: F.lit(0)}
        )
        for stride in strides:
            bound_key = F.get(bound_keys, slice_index + stride - 1)
            bound_value = F.get(bound_values, slice_index + stride - 1)
            is_after = F.when(
                key == bound_key,
                F.coalesce(order_value > bound_value, order_value.isNotNull()),
            ).otherwise(key > bound_key)
            rows = rows.withColumn(
                SLICE_COLUMN,
                F.when(is_after, slice_index + stride).otherwise(slice_index),
            )

        def advance(count: Column, stride: Column) -> Column:
            return F.when(
                self._position >= F.get(boundaries, count + stride - 1), count + stride
            ).otherwise(count)

        is_tied = (key == F.get(bound_keys, slice_index)) & order_value.eqNullSafe(
            F.get(bound_values, slice_index)
        )
        exact_index = F.when(
            is_tied, F.aggregate(F.lit(strides), slice_index, advance)
        ).otherwise(slice_index)
        # Spark traces join keys back through projections, and would otherwise expand every branch of the search.
        return (
            rows.withColumn(SLICE_COLUMN, exact_index)
            .withColumn(SLICE_COLUMN, evaluate_once(slice_index))
            .drop("_key")
        )

    def slices_in_reach(self, before: int, after: int) -> Column:
        """Return the slices that need a row for a frame of ``before`` preceding and ``after`` following rows.

        Requires the columns added by :meth:`number`. Every sampled position is an actual row, so extending
        a slice by that many samples at each end gives enough overlap.
        """
        if max(before, after) > SAMPLES_PER_SLICE:
            raise ValueError(f"a frame can reach at most {SAMPLES_PER_SLICE} rows")
        slice_index = F.col(SLICE_COLUMN)
        position = F.when(F.col(IS_BOUNDARY_COLUMN), self._position)
        first, last = slice_index, slice_index
        if after:
            first = F.when(
                position < F.get(self._positions(after), slice_index - 1),
                slice_index - 1,
            ).otherwise(slice_index)
        if before:
            last = F.when(
                position >= F.get(self._positions(-before), slice_index),
                slice_index + 1,
            ).otherwise(slice_index)
        return F.sequence(first, last)

    def _positions(self, offset: int = 0) -> Column:
        """Return a constant array of the positions ``offset`` samples away from each boundary."""
        positions = ",".join(
            self._sampled[key][index + offset] for key, index in self._cuts
        )
        return F.from_json(
            F.lit(f"[{positions}]"), self._array_type, FORMAT_OPTIONS["json"]
        )


def _sample_by_key(positions: DataFrame) -> dict[int, list[str]]:
    """Return the sorted, distinct sampled positions per key hash as JSON, or an empty dict for small inputs."""
    spark = positions.sparkSession
    n_rows = positions.count()
    n_slices = min(
        n_rows // slice_rows(spark), SLICES_PER_TASK * parallelism(spark), MAX_SLICES
    )
    if n_slices < 2:
        return {}
    sample_size = SAMPLES_PER_SLICE * n_slices
    sample = (
        positions.sample(fraction=min(1.0, sample_size / n_rows), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
        .select("position._key", F.to_json("position", FORMAT_OPTIONS["json"]))
        .collect()
    )
    by_key = itertools.groupby(sample, key=lambda row: row[0])
    return {
        key: list(dict.fromkeys(position for _, position in group))
        for key, group in by_key
    }
