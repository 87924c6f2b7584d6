"""Change point detection for sensor time series.

Each reading is compared with its neighbours, regardless of sampling rate or regularity. Thresholds allow for
plausible weather changes between readings, so a reporting gap is not mistaken for a level shift or noise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import Bounds
from fleetgauge.functions.times import HOUR, MICROSECOND, epoch_micros
from fleetgauge.operators.series import Series, total
from fleetgauge.plans.fleet import TIME_ORDER, Fleet

# Limits on weather-driven change: slope (degrees/hour), curvature (degrees/hour^2) and total change (degrees).
WEATHER_SLOPE_BOUNDS = Bounds(-3.0, 3.0)
WEATHER_CURVATURE = 0.3
WEATHER_SWING = 30.0

# Error margin for a healthy sensor's delta between two readings; closely spaced readings give an unreliable trend.
RISE_ERROR_DEGREES = 0.5

# A level shift is a sudden step of at least this size that clearly exceeds the noise and does not immediately revert.
MIN_STEP_DEGREES = 3.0
MIN_STEP_NOISE_RATIO = 8.0
SPIKE_RECOVERY_RATIO = 0.5

# Noise is compared over this many readings on each side, trimming the few affected by a step or spike.
SIDE_READINGS = 20
MIN_SIDE_READINGS = 8
DISTURBED_READINGS = 3

# Noise must change by this factor, or by more if either window is short. Noise below the floor is negligible.
MIN_NOISE_FACTOR = 5.0
NOISE_FLOOR_DEGREES = 0.02

_SIDES = ("before", "after")


def change_point_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's temperature series at level shifts and noise changes.

    A segment spans ``start_ts`` to ``end_ts`` inclusive, and its ``cause`` is ``start``, ``level`` or ``noise``.
    Its ``noise`` is the mean absolute residual from linear interpolation between each reading's neighbours.
    Distinguishing a step from a spike requires two readings on each side; detecting a noise change requires eight.
    """
    readings = Fleet(spark, data_dir).timed_temperatures()
    return Series.apart(
        readings.distinct(), ["sensor_id"], TIME_ORDER, _segments, like=readings
    )


def _segments(series: Series) -> DataFrame:
    """Build the segments. Window results get their own columns because Spark would recompute them per reference."""
    return (
        series.with_columns(
            {"hours": epoch_micros(F.col("event_ts")) / (HOUR // MICROSECOND)}
        )
        .nearby(_neighbour_columns, before=3, after=2)
        .with_columns(_compare_with_neighbours())
        .nearby(_side_window_stats, before=SIDE_READINGS, after=SIDE_READINGS - 1)
        .with_columns(
            {
                f"noise_{side}": _trimmed_mean(F.col(f"jitters_{side}"))
                for side in _SIDES
            }
        )
        .with_columns(_compare_side_windows())
        .nearby(_classify_cause, before=SIDE_READINGS, after=SIDE_READINGS)
        .keeping("temperature", "jitter", "cause")
        .running({"segment_no": total(F.col("cause").isNotNull().cast("int"))})
        .to_frame()
        .groupBy("sensor_id", F.col("segment_no").cast("int").alias("segment_no"))
        .agg(
            F.max("cause").alias("cause"),
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count("*").alias("n"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("jitter").alias("noise"),
        )
    )


def _neighbour_columns(window: WindowSpec) -> dict[str, Column]:
    columns = ("temperature", "hours")
    offsets = (-3, -2, -1, 1, 2)
    return {
        f"{column}{offset:+}": F.lead(column, offset).over(window)
        for column in columns
        for offset in offsets
    }


def _compare_with_neighbours() -> dict[str, Column]:
    """Compute each reading's residual (``jitter``), its weather allowance (``bend``) and the incoming ``step``."""

    def diff(column: str, start_offset: int, end_offset: int) -> Column:
        earlier, later = (
            F.col(f"{column}{offset:+}" if offset else column)
            for offset in (start_offset, end_offset)
        )
        return later - earlier

    deltas, gap_hours = (
        {i: diff(column, i - 1, i) for i in range(-2, 3)}
        for column in ("temperature", "hours")
    )
    interpolation_weight = F.coalesce(
        F.try_divide(gap_hours[0], gap_hours[0] + gap_hours[1]), F.lit(0.5)
    )
    trend = (
        sum(
            WEATHER_SLOPE_BOUNDS.clamp(
                F.coalesce(F.try_divide(deltas[i], gap_hours[i]), F.lit(0.0))
            )
            for i in (-1, 1)
        )
        / 2
    )
    sign = F.signum(deltas[0])
    detrended_delta = sign * (deltas[0] - trend * gap_hours[0])
    curvature_allowance = WEATHER_CURVATURE * gap_hours[0] * diff("hours", -2, 1) / 2
    trend_uncertainty = F.try_divide(
        RISE_ERROR_DEGREES * gap_hours[0], F.least(gap_hours[-1], gap_hours[1])
    )
    weather_allowance = F.least(
        curvature_allowance + trend_uncertainty,
        WEATHER_SLOPE_BOUNDS.high * gap_hours[0],
        F.lit(WEATHER_SWING),
    )
    max_reversal = F.greatest(*(-sign * deltas[i] for i in (-2, -1, 1, 2)))
    is_sustained = (
        deltas[-1].isNotNull()
        & deltas[1].isNotNull()
        & (max_reversal < SPIKE_RECOVERY_RATIO * detrended_delta)
    )
    return {
        "jitter": F.abs(deltas[0] - interpolation_weight * (deltas[0] + deltas[1])),
        "bend": Bounds(0.0, WEATHER_SWING).clamp(
            WEATHER_CURVATURE * gap_hours[0] * gap_hours[1]
        ),
        "step": F.when(
            is_sustained, F.least(sign * deltas[0], detrended_delta) - weather_allowance
        ),
    }


def _side_window_stats(window: WindowSpec) -> dict[str, Column]:
    frames = dict(zip(_SIDES, _side_windows(window, SIDE_READINGS)))
    return {
        **{
            f"jitters_{side}": F.sort_array(F.collect_list("jitter").over(frame))
            for side, frame in frames.items()
        },
        **{f"bend_{side}": F.avg("bend").over(frame) for side, frame in frames.items()},
        "contrast": _noise_contrast(window),
    }


def _compare_side_windows() -> dict[str, Column]:
    """Flag level shifts (``is_step``) and noise changes (``differs``); zero ``contrast`` if a window is too short."""
    noise_levels, allowances = (
        [F.col(f"{name}_{side}") for side in _SIDES] for name in ("noise", "bend")
    )
    smaller_window_size = F.least(*(F.size(f"jitters_{side}") for side in _SIDES))

    def noise_ratio(high_side: int, low_side: int) -> Column:
        # Subtract the extra weather allowance so that sparser sampling is not mistaken for higher noise.
        adjusted_noise = noise_levels[high_side] - F.greatest(
            allowances[high_side] - allowances[low_side], F.lit(0.0)
        )
        return (adjusted_noise + NOISE_FLOOR_DEGREES) / (
            noise_levels[low_side] + NOISE_FLOOR_DEGREES
        )

    ratio_threshold = F.exp(
        math.log(MIN_NOISE_FACTOR)
        * F.sqrt(F.try_divide(F.lit(SIDE_READINGS), smaller_window_size))
    )
    step_thresholds = (
        MIN_STEP_NOISE_RATIO * (noise - allowance)
        for noise, allowance in zip(noise_levels, allowances)
    )
    return {
        "is_step": F.col("step")
        >= F.greatest(F.lit(MIN_STEP_DEGREES), *step_thresholds),
        "differs": (smaller_window_size >= MIN_SIDE_READINGS)
        & (F.greatest(noise_ratio(0, 1), noise_ratio(1, 0)) >= ratio_threshold),
        "contrast": F.when(
            smaller_window_size >= MIN_SIDE_READINGS, F.col("contrast")
        ).otherwise(0),
    }


def _noise_contrast(window: WindowSpec) -> Column:
    """Return a score that peaks at noise changes, sharpened by log scaling and higher weights for nearby readings."""
    log_noise = F.avg(F.log(F.col("jitter") + NOISE_FLOOR_DEGREES))
    frame_pairs = (
        _side_windows(window, size)
        for size in (DISTURBED_READINGS, MIN_SIDE_READINGS, SIDE_READINGS)
    )
    # Cast to single precision so that rounding errors don't break ties between equal scores.
    return F.abs(
        sum(
            log_noise.over(after) - log_noise.over(before)
            for before, after in frame_pairs
        )
    ).cast("float")


def _side_windows(window: WindowSpec, size: int) -> tuple[WindowSpec, WindowSpec]:
    """Return two window frames of ``size`` rows: one preceding the current row and one starting at it."""
    return window.rowsBetween(-size, -1), window.rowsBetween(0, size - 1)


def _trimmed_mean(sorted_values: Column) -> Column:
    """Average an ascending array without its top values. The sum is unrolled as Spark has no codegen for lambdas."""
    n_retained = F.greatest(F.size(sorted_values) - DISTURBED_READINGS, F.lit(0))
    terms = (
        F.when(n_retained > i, F.get(sorted_values, i)).otherwise(0.0)
        for i in range(SIDE_READINGS - DISTURBED_READINGS)
    )
    return F.try_divide(sum(terms), n_retained)


def _classify_cause(window: WindowSpec) -> dict[str, Column]:
    contrast = F.col("contrast")
    centred_frame = window.rowsBetween(-DISTURBED_READINGS, DISTURBED_READINGS)
    before = window.rowsBetween(-SIDE_READINGS, -1)
    after = window.rowsBetween(1, SIDE_READINGS)
    is_local_max = (contrast > F.max(contrast).over(before)) & (
        contrast >= F.max(contrast).over(after)
    )
    is_noise_change = (
        is_local_max
        & F.bool_or("differs").over(centred_frame)
        & (F.count_if("is_step").over(centred_frame) == 0)
    )
    cause = F.when(F.lag("reading_id").over(window).isNull(), "start").when(
        F.col("is_step"), "level"
    )
    return {"cause": cause.when(is_noise_change, "noise")}
