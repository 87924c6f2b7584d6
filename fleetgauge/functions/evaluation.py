"""Helpers for combining predicates and evaluating expensive expressions only once per row."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, since chaining thousands would overflow Spark's stack."""
    conditions = list(conditions) or [F.lit(False)]
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Return ``value`` as a new column, preventing Spark from inlining its expression into downstream filters."""
    return F.explode(F.array(value))
