"""Helpers for per-group iterative fits, which are much cheaper in a single task when the group fits in memory."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.session import slice_rows
from fleetgauge.workspace import materialize

# Maximum group size for an in-memory fit, in slices (one million rows by default).
MAX_IN_MEMORY_SLICES = 20


def fit_by_group_size(
    df: DataFrame,
    key: str,
    fit_in_memory: Callable[[DataFrame], DataFrame],
    fit_distributed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route groups within the size limit to ``fit_in_memory`` and larger ones to ``fit_distributed``."""
    df = materialize(df)
    max_rows = MAX_IN_MEMORY_SLICES * slice_rows(df.sparkSession)
    oversized = materialize(
        df.groupBy(key)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > max_rows)
    )
    if oversized.isEmpty():
        return fit_in_memory(df)
    joined = skew_aware_join(df, oversized, [key])
    small_df, large_df = (
        joined.filter(predicate).drop("_size")
        for predicate in (F.isnull("_size"), F.isnotnull("_size"))
    )
    return fit_in_memory(small_df).unionByName(fit_distributed(materialize(large_df)))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
