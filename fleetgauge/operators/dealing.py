"""Repartitioning that scales the partition count with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.session import required_task_count


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition as needed for about ``n_rows`` rows. A later join or aggregation on ``keys`` reuses the shuffle."""
    n_tasks = required_task_count(df.sparkSession, n_rows)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_tasks, n_cores), *keys) if n_tasks else df
