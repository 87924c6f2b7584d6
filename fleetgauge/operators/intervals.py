"""Gap detection and range joins for half-open integer ranges, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.series import Series, total
from fleetgauge.workspace import materialize

_BITS_PER_LEVEL = 4


def find_range_gaps(
    ranges: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the maximal gaps ``[range_start, range_end)`` between the ranges of each key.

    Ranges may overlap; those that are empty or have a null bound are ignored.
    """
    position, delta = F.col("_at"), F.col("_opened")
    bounds = (
        F.struct(F.col(name).alias("_at"), F.lit(sign).alias("_opened"))
        for name, sign in ((start, 1), (end, -1))
    )
    bounds = ranges.filter(F.col(start) < F.col(end)).select(
        *keys, F.inline(F.array(*bounds))
    )
    bounds = materialize(
        bounds.groupBy(*keys, position)
        .agg(F.sum(delta).alias("_opened"))
        .filter(delta != 0)
    )
    return (
        Series.of(bounds, keys, ["_at"])
        .nearby(lambda window: {"range_start": F.lag(position).over(window)}, before=1)
        .running({"_open": total(delta)})
        .to_frame()
        .filter((F.col("_open") == delta) & F.col("range_start").isNotNull())
        .select(*keys, "range_start", position.alias("range_end"))
    )


def join_ranges(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], point_col: str
) -> DataFrame:
    """Join each row to the ``ranges`` of its key that contain ``point_col``. ``ranges`` should be materialized.

    Each range is assigned to the one or two bins it overlaps, using a bin size at least as large as the range.
    Each point probes one bin per bin size in use. This yields few false candidates, and a range
    of any length expands to at most two rows.
    """
    start = F.col("range_start")
    end = F.col("range_end")

    def get_bin(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("_bits"))

    length = end.cast("decimal(20)") - start.cast("decimal(20)")
    bits = F.least(
        (F.floor(F.log2(length) / _BITS_PER_LEVEL) + 1) * _BITS_PER_LEVEL, F.lit(63)
    ).cast("int")
    ranges = ranges.filter(start < end).withColumn("_bits", bits)
    bin_levels = F.lit(ranges.agg(F.collect_set("_bits")).first()[0]).cast("array<int>")
    binned_ranges = ranges.withColumn(
        "_cell", F.explode(F.sequence(get_bin(start), get_bin(end - 1)))
    )
    binned_points = points.withColumn("_bits", F.explode(bin_levels)).withColumn(
        "_cell", get_bin(F.col(point_col))
    )
    candidates = skew_aware_join(
        binned_points, binned_ranges, [*keys, "_bits", "_cell"], "inner"
    )
    return candidates.filter(
        (start <= F.col(point_col)) & (F.col(point_col) < end)
    ).drop("_bits", "_cell")
