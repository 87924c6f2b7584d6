"""Predicates and aggregate functions for numeric columns that may contain null, NaN or infinity."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value must cross a computed threshold by this margin, so that floating-point error cannot change the result.
TOLERANCE = 1e-9


class Bounds(NamedTuple):
    """An inclusive range. NaN sorts above every number in Spark, so it is always out of range."""

    low: float
    high: float

    def contain(self, value: Column) -> Column:
        return value.between(self.low, self.high)

    def keep(self, value: Column) -> Column:
        """Replace out-of-range values with null so that aggregates ignore them."""
        return F.when(self.contain(value), value)

    def clamp(self, value: Column) -> Column:
        return (
            F.when(value < self.low, self.low)
            .when(value > self.high, self.high)
            .otherwise(value)
        )

    def side(self, value: Column) -> Column:
        """Return ``'low'`` for values below the range, ``'high'`` for values above it, and null otherwise."""
        return F.when(value < self.low, "low").when(value > self.high, "high")


def is_finite(value: Column) -> Column:
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate means weighted by their counts.

    Null values must have zero or null weight. Return null if the total weight is zero or null.
    """
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def value_range(value: Column) -> Column:
    """Return the group's maximum minus its minimum."""
    return F.max(value) - F.min(value)


def sample_stddev(value: Column) -> Column:
    """Return the group's sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return F.when(
        F.count(value) > 1,
        F.when(value_range(value) > 0, F.stddev_samp(value)).otherwise(0.0),
    )


def pearson(x: Column, y: Column, min_range: float = math.ulp(0.0)) -> Column:
    """Return the group's Pearson correlation over rows where both values are non-null.

    The result is null if either column's range is less than ``min_range``. Spark's built-in ``corr``
    divides by zero on a constant column, which fails the job in ANSI mode.
    """
    x, y = F.when(y.isNotNull(), x).cast("double"), F.when(x.isNotNull(), y).cast(
        "double"
    )
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        F.least(value_range(x), value_range(y)) >= min_range,
        Bounds(-1.0, 1.0).clamp(correlation),
    )
