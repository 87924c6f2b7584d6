"""Per-key time series operators. The first order column of a :class:`Series` is its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import TOLERANCE, weighted_mean
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    truncate_to_day,
    hour_start,
    seconds_between,
    to_seconds,
)
from fleetgauge.operators.series import Series, total

# The three events each row generates in a sliding time window, in their sort order for equal timestamps.
_ENTERS, _IS_READ, _LEAVES = range(3)

# Multiples of this step add exactly in double precision, up to sums of about 10^12.
_QUANTIZATION_STEP = 2.0**-10


def gaps(series: Series) -> DataFrame:
    """Add ``gap_seconds``, the time since the key's previous row, or null for its first row."""
    time = F.col(series.order[0])
    df = series.nearby(
        lambda window: {"_previous": F.lag(time).over(window)}, before=1
    ).to_frame()
    return df.withColumn("gap_seconds", seconds_between(F.col("_previous"), time)).drop(
        "_previous"
    )


def find_missing_steps(
    entities: DataFrame,
    observations: DataFrame,
    calendar: DataFrame,
    key: str,
    step: str,
) -> DataFrame:
    """Pair each row of ``entities`` with every ``calendar`` step missing from ``observations`` for its ``key``.

    Computes the set difference between the calendar's steps and each key's. Both sets are bounded by
    the time range regardless of row count, and only the missing steps are exploded into rows.
    """
    all_steps = calendar.agg(F.collect_set(step)).scalar()
    observed_steps = (
        observations.select(key, step)
        .dropna()
        .distinct()
        .groupBy(key)
        .agg(F.collect_list(step).alias("_seen"))
    )
    missing = F.array_except(all_steps, F.coalesce("_seen", F.array()))
    with_missing = entities.join(observed_steps, key, "left").withColumn(
        "_missing", missing
    )
    return with_missing.select(*entities.columns, F.explode("_missing").alias(step))


def forward_fill(series: Series, column: str, max_gap: timedelta) -> DataFrame:
    """Fill nulls with the last value measured at most ``max_gap`` earlier.

    ``fill_kind`` indicates whether a value is ``measured``, ``carried`` or still ``missing``.
    """
    time = F.col(series.order[0])
    value = F.col(column)
    aggregates = {
        "_last": series.latest(value),
        "_last_time": series.latest(F.when(value.isNotNull(), time)),
    }
    fill_value = F.when(time - F.col("_last_time") <= F.lit(max_gap), F.col("_last"))
    fill_kind = (
        F.when(value.isNotNull(), "measured")
        .when(fill_value.isNotNull(), "carried")
        .otherwise("missing")
    )
    filled = series.running(aggregates).with_columns(
        {column: F.coalesce(value, fill_value), "fill_kind": fill_kind}
    )
    return filled.to_frame().drop(*aggregates)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    version_order: tuple[str, str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the latest version of its key that starts at or before the row's timestamp.

    Each order is a timestamp and a unique id. The inputs are unioned into one series, so cost scales with the sum
    of their sizes rather than the product. ``like`` is a cheaper sampling proxy for ``df``; see :meth:`Series.of`.
    """
    attributes = [name for name in versions.columns if name not in keys]

    def add_sort_columns(
        side: DataFrame, order: tuple[str, str], is_row: bool
    ) -> DataFrame:
        return side.withColumns(
            {"_time": F.col(order[0]), "_is_row": F.lit(is_row), "_id": F.col(order[1])}
        )

    sort_columns = ["_time", "_is_row", "_id"]
    version_starts = add_sort_columns(versions, version_order, False).filter(
        F.col("_time").isNotNull()
    )
    version_starts = version_starts.select(
        *keys, *sort_columns, F.struct(*attributes).alias("_version")
    )

    def union_versions(side: DataFrame) -> DataFrame:
        return add_sort_columns(side, row_order, True).unionByName(
            version_starts, allowMissingColumns=True
        )

    series = Series.of(
        union_versions(df),
        keys,
        sort_columns,
        like=None if like is None else union_versions(like),
    )
    matched = series.running({"_in_force": series.latest(F.col("_version"))}).to_frame()
    return matched.filter("_is_row").select(*df.columns, "_in_force.*")


def resample_hourly(series: Series, column: str, max_gap: timedelta) -> DataFrame:
    """Resample to an hourly ``grid_ts``, interpolating linearly between points at most ``max_gap`` apart.

    The series must have one point per key and timestamp. ``interpolated`` is false where a point is on the hour.
    """
    time = F.col(series.order[0])
    value = F.col(column)
    next_time = F.col("_next_time")
    next_value = F.col("_next_value")
    grid = F.col("grid_ts")
    segments = series.nearby(
        lambda window: {
            "_next_time": F.lead(time).over(window),
            "_next_value": F.lead(value).over(window),
        },
        after=1,
    ).to_frame()
    end = F.when(next_time - time <= F.lit(max_gap), next_time).otherwise(time)
    segments = segments.withColumns({"_hour": hour_start(time), "_end": end})
    whole_hours = F.floor(
        seconds_between(F.col("_hour"), F.col("_end")) / HOUR.total_seconds()
    )
    hours = segments.withColumn("_step", F.explode(F.sequence(F.lit(0), whole_hours)))
    hours = hours.withColumn("grid_ts", F.col("_hour") + F.col("_step") * F.lit(HOUR))
    interpolated_value = value + (next_value - value) * seconds_between(
        time, grid
    ) / seconds_between(time, next_time)
    return hours.filter(
        (grid == time) | ((grid > time) & (grid < F.col("_end")))
    ).select(
        *series.keys,
        grid,
        F.when(grid == time, value).otherwise(interpolated_value).alias(column),
        (grid != time).alias("interpolated"),
    )


def rolling_stats_by_rows(
    series: Series, column: str, window_size: int, suffix: str
) -> DataFrame:
    """Add ``avg_``, ``min_`` and ``max_<suffix>`` over the current row and the ``window_size - 1`` preceding rows."""

    def build_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            f"{name}_{suffix}": F.call_function(name, F.col(column)).over(frame)
            for name in ("avg", "min", "max")
        }

    return series.nearby(build_stats, before=window_size - 1).to_frame()


def rolling_stats_by_time(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    column: str,
    window_duration: timedelta,
    suffix: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_`` and ``avg_<suffix>`` over the key's finite values in the trailing ``window_duration``, inclusive.

    A range frame would re-aggregate the whole window for every row. Instead, each value is added to a running
    total at its timestamp and subtracted ``window_duration`` later, so cost is independent of a key's density.
    Values are split into a quantized part that sums exactly and a small residual to limit accumulated rounding error.
    """
    time, row_id = order
    phase, value = F.col("_phase"), F.col(column)

    def explode_events(source: DataFrame) -> DataFrame:
        events = source.withColumn(
            "_phase", F.explode(F.lit([_ENTERS, _IS_READ, _LEAVES]))
        )
        payload = {
            name: F.when(phase == _IS_READ, F.col(name))
            for name in source.drop(*keys, *order, column).columns
        }
        event_time = F.when(
            phase == _LEAVES, F.col(time) + F.lit(window_duration)
        ).otherwise(F.col(time))
        return events.withColumns({time: event_time, **payload})

    sign = F.when(phase == _ENTERS, 1).when(phase == _LEAVES, -1)
    quantized = F.rint(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    sums = {
        "_n": total(sign),
        "_coarse": total(sign * quantized),
        "_rest": total(sign * (value - quantized)),
    }
    series = Series.of(
        explode_events(df),
        keys,
        [time, "_phase", row_id],
        like=None if like is None else explode_events(like),
    )
    window_totals = series.running(sums).to_frame().filter(phase == _IS_READ)
    mean = (F.col("_coarse") + F.col("_rest")) / F.col("_n")
    return window_totals.select(
        *df.columns, F.col("_n").alias(f"n_{suffix}"), mean.alias(f"avg_{suffix}")
    )


def time_weighted_daily_mean(
    series: Series, column: str, max_hold: timedelta
) -> DataFrame:
    """Return ``covered_seconds`` and ``weighted_mean`` per key and ``event_date``.

    Each value is held until the next row, for at most ``max_hold``, which must not exceed a day.
    """
    if max_hold > DAY:
        raise ValueError("a value can't be held for more than a day")
    time = F.col(series.order[0])
    hold_end = F.col("_until")
    duration = F.col("held")
    df = series.nearby(
        lambda window: {
            "_until": F.least(F.lead(time).over(window), time + F.lit(max_hold))
        },
        after=1,
    ).to_frame()

    def build_interval(start: Column, end: Column) -> Column:
        return F.struct(
            start.cast("date").alias("event_date"), (end - start).alias("held")
        )

    midnight = truncate_to_day(time) + F.lit(DAY)
    intervals = F.array(
        build_interval(time, F.least(hold_end, midnight)),
        build_interval(midnight, hold_end),
    )
    return (
        df.select(*series.keys, column, F.inline(intervals))
        .filter(duration > F.lit(timedelta(0)))
        .groupBy(*series.keys, "event_date")
        .agg(
            to_seconds(F.sum(duration)).alias("covered_seconds"),
            weighted_mean(F.col(column), to_seconds(duration)).alias("weighted_mean"),
        )
    )


def find_runs(
    series: Series,
    column: str,
    aggregates: Sequence[Column] = (),
    max_gap: timedelta | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null value and no gap above ``max_gap``.

    The output has the keys, ``column``, ``aggregates``, ``first_id`` (the last order column of the run's
    first row), ``start_ts``, ``end_ts``, ``n`` (at least ``min_rows``) and ``ongoing``, which is true
    if the key has no later row.
    """
    time = F.col(series.order[0])
    row_id = F.col(series.order[-1])
    value = F.col(column)

    def flag_run_boundaries(window: WindowSpec) -> dict[str, Column]:
        continues_run = value == F.lag(value).over(window)
        if max_gap is not None:
            continues_run &= time - F.lag(time).over(window) <= F.lit(max_gap)
        return {
            "_continues": continues_run.eqNullSafe(True),
            "_is_repeated": value == F.lead(value).over(window),
            "_is_last": F.lead(row_id).over(window).isNull(),
        }

    flagged = series.nearby(flag_run_boundaries, before=1, after=1)
    df = flagged.running(
        {"first_id": flagged.latest(F.when(~F.col("_continues"), row_id))}
    ).to_frame()
    if min_rows > 1:
        df = df.filter(F.col("_continues") | F.col("_is_repeated"))
    return (
        df.filter(value.isNotNull())
        .groupBy(*series.keys, "first_id", column)
        .agg(
            F.min(time).alias("start_ts"),
            F.max(time).alias("end_ts"),
            F.count("*").alias("n"),
            F.bool_or("_is_last").alias("ongoing"),
            *aggregates,
        )
        .filter(F.col("n") >= min_rows)
    )


def despike(series: Series, column: str, reach: int, max_jump: float) -> DataFrame:
    """Replace values more than ``max_jump`` from the centered rolling median with that median, and set ``is_spike``.

    The median uses the original values of the row and ``reach`` rows on each side. Rows with an
    incomplete window are left unchanged.
    """
    value, median = F.col(column), F.col("_median")

    def build_rolling_median(window: WindowSpec) -> dict[str, Column]:
        values = [
            F.lag(value, offset).over(window) if offset else value
            for offset in range(-reach, reach + 1)
        ]
        is_complete = values[0].isNotNull() & values[-1].isNotNull()
        return {"_median": F.when(is_complete, F.sort_array(F.array(*values))[reach])}

    df = series.nearby(build_rolling_median, before=reach, after=reach).to_frame()
    is_spike = (F.abs(value - median) > max_jump + TOLERANCE).eqNullSafe(True)
    return df.withColumns(
        {"is_spike": is_spike, column: F.when(is_spike, median).otherwise(value)}
    ).drop("_median")
