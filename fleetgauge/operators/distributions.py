"""Exact order statistics for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module pre-aggregates into value counts and derives each value's rank from their cumulative sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, value_range
from fleetgauge.operators.reshaping import unpivot_metrics
from fleetgauge.operators.series import Series, total
from fleetgauge.workspace import materialize


def describe(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics over the finite values of each group, omitting groups that have none.

    Returns ``n``, ``mean_value``, ``sd``, ``min_value``, the requested ``quantiles`` and ``max_value``.
    The quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    """
    value, n = F.col("value"), F.col("n")
    sum_squares = F.sum(F.col("n_equal") * F.pow(value - F.col("value_sum") / n, 2))
    return (
        _ranked_values(df, keys, column)
        .groupBy(*keys, "n")
        .agg(
            (F.max("value_sum") / n).alias("mean_value"),
            F.when(
                n > 1,
                F.when(value_range(value) > 0, F.sqrt(sum_squares / (n - 1))).otherwise(
                    0.0
                ),
            ).alias("sd"),
            F.min(value).alias("min_value"),
            *(_quantile(p).alias(name) for name, p in quantiles.items()),
            F.max(value).alias("max_value"),
        )
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n`` and the requested ``quantiles`` per group, as computed by :func:`describe`."""
    return describe(df, keys, column, quantiles).select(*keys, "n", *quantiles)


def mean_ranks(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the one-based ``rank`` of each distinct ``value`` in a group. Ties get their average rank."""
    rank = F.col("n_through") - (F.col("n_equal") - 1) / 2
    return _ranked_values(df, keys, column).select(*keys, "value", rank.alias("rank"))


def shape(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``n`` and the population ``skewness`` and ``excess_kurtosis`` per group.

    Both statistics are null for groups that are constant or have fewer than three values.
    """
    is_defined = (F.count(column) >= 3) & (value_range(F.col(column)) > 0)
    return df.groupBy(*keys).agg(
        F.count(column).alias("n"),
        F.when(is_defined, F.skewness(column)).alias("skewness"),
        F.when(is_defined, F.kurtosis(column)).alias("excess_kurtosis"),
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram of each column (``metric``) from its min to its max, including empty bins."""
    values = unpivot_metrics(df, columns)
    # One row per column, so this is safe to broadcast.
    ranges = values.groupBy("metric").agg(
        F.min("value").alias("low"), value_range(F.col("value")).alias("span")
    )
    low, span = F.col("low"), F.col("span")
    bin_index = F.when(
        span > 0, F.floor((F.col("value") - low) / span * bins)
    ).otherwise(0)
    counts = (
        values.join(F.broadcast(ranges), "metric")
        .groupBy(
            "metric",
            "low",
            "span",
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .count()
        .groupBy("metric", "low", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "metric",
        "bin",
        (low + span * F.col("bin") / bins).alias("bin_low"),
        (low + span * (F.col("bin") + 1) / bins).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("n"),
    )


def day_to_day_distance(
    df: DataFrame, keys: Sequence[str], date_col: str, column: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each day's values and the previous day's."""
    sample_labels = F.array(
        F.struct(F.col(date_col), F.lit(True).alias("is_own")),
        F.struct(F.date_add(date_col, 1).alias(date_col), F.lit(False).alias("is_own")),
    )
    counts = (
        df.select(*keys, column, F.inline(sample_labels))
        .groupBy(*keys, date_col, column)
        .agg(
            F.count_if("is_own").alias("own"),
            F.count_if(~F.col("is_own")).alias("previous"),
        )
    )
    current = total(F.col("own"))
    previous = total(F.col("previous"))
    sample_sizes = {"n": current.overall(), "n_previous": previous.overall()}
    cumulative = (
        Series.of(materialize(counts), [*keys, date_col], [column], is_stored=True)
        .running({"own_through": current, "previous_through": previous, **sample_sizes})
        .to_frame()
        .filter((F.col("n") > 0) & (F.col("n_previous") > 0))
    )
    cdf_diff = F.col("own_through") / F.col("n") - F.col("previous_through") / F.col(
        "n_previous"
    )
    return cumulative.groupBy(*keys, date_col, "n", "n_previous").agg(
        F.max(F.abs(cdf_diff)).alias("ks_distance")
    )


def _ranked_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct finite ``value`` with its count, its cumulative count and the group's totals."""
    values = df.select(*keys, F.col(column).cast("double").alias("value")).filter(
        is_finite(F.col("value"))
    )
    counts = materialize(
        values.groupBy(*keys, "value").agg(F.count("*").alias("n_equal"))
    )
    n = total(F.col("n_equal"))
    value_sum = total(F.col("n_equal") * F.col("value"))
    aggregates = {"n_through": n, "n": n.overall(), "value_sum": value_sum.overall()}
    return (
        Series.of(counts, keys, ["value"], is_stored=True)
        .running(aggregates)
        .to_frame()
    )


def _quantile(p: float) -> Column:
    position = (F.col("n") - 1) * F.lit(float(p))
    lower, upper = (
        F.min(F.when(F.col("n_through") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return F.least(lower + (upper - lower) * (position - F.floor(position)), upper)
