"""Row validation, standardization and deduplication. All except deduplication also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.evaluation import all_of, any_of
from fleetgauge.functions.numbers import Bounds, finite_or_null, is_finite
from fleetgauge.functions.times import hour_start

Limit = Column | float | None


def with_rejection_reason(
    df: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    """Add ``reason``: the name of the first matching rule in ``rejection_rules``, or null for a valid row."""
    return df.withColumn(
        "reason",
        F.coalesce(
            *(F.when(condition, name) for name, condition in rejection_rules.items())
        ),
    )


def quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input by ``reason`` into valid and rejected DataFrames. Every row ends up in exactly one."""
    return df.filter(F.col("reason").isNull()).drop("reason"), df.filter(
        F.col("reason").isNotNull()
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str | Callable[[Column], Column]]
) -> DataFrame:
    """Cast each listed column to a SQL type or apply a parser to it. Values that can't be converted become null."""

    def convert(value: Column, target: str | Callable[[Column], Column]) -> Column:
        return target(value) if callable(target) else value.try_cast(target)

    return df.withColumns(
        {name: convert(F.col(name), target) for name, target in types.items()}
    )


def filter_valid_range(
    df: DataFrame, limits: Mapping[str, tuple[Limit, Limit]]
) -> DataFrame:
    """Keep the rows whose columns are finite and within their inclusive limits. A null limit means unbounded."""

    def is_in_range(value: Column, low: Column, high: Column) -> Column:
        return (
            is_finite(value)
            & (low.isNull() | (value >= low))
            & (high.isNull() | (value <= high))
        )

    return df.filter(
        all_of(
            is_in_range(F.col(name), F.lit(low), F.lit(high))
            for name, (low, high) in limits.items()
        )
    )


def handle_nulls(
    df: DataFrame,
    required: Sequence[str] = (),
    one_of: Sequence[str] = (),
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Replace NaN and infinities with null, drop incomplete rows, and fill remaining nulls with the ``fill`` defaults.

    A row is incomplete if any ``required`` column is null or all ``one_of`` columns are null.
    """
    df = df.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )
    df = df.filter(all_of(F.col(name).isNotNull() for name in required))
    if one_of:
        df = df.filter(any_of(F.col(name).isNotNull() for name in one_of))
    return df.fillna(dict(fill)) if fill else df


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, with the number of dropped duplicates as ``n_dropped``."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.max).drop("n_dropped")


def time_features(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``event_date``, ``event_hour``, ``weekday`` (1 is Sunday) and ``hour_start``."""
    timestamp = F.col(time_column)
    return df.withColumns(
        {
            "event_date": timestamp.cast("date"),
            "event_hour": F.hour(timestamp),
            "weekday": F.dayofweek(timestamp),
            "hour_start": hour_start(timestamp),
        }
    )


def band_alerts(df: DataFrame, column: str, band: Bounds) -> DataFrame:
    """Return the rows outside ``band``, with the side they fall on (``band``) and their distance from it (``excess``)."""
    value = F.col(column)
    out_of_range_df = df.filter(is_finite(value) & ~band.contain(value))
    return out_of_range_df.withColumns(
        {"band": band.side(value), "excess": F.abs(value - band.clamp(value))}
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Keep one row per key. Uses an aggregate instead of a window, so each task shuffles one row even for a hot key."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("row"),
        F.count("*").alias("n"),
    )
    return deduped_df.select(
        *keys, "row.*", (F.col("n") - 1).alias("n_dropped")
    ).select(*df.columns, "n_dropped")
