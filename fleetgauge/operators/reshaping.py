"""Reshaping for small reports: unpivoting to long format and filling in missing combinations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite


def unpivot_metrics(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``metric`` and ``value``, with ``keep`` as ID columns. Non-finite values are dropped."""
    numeric_df = df.select(
        *keep, *(F.col(name).cast("double").alias(name) for name in columns)
    )
    return numeric_df.unpivot(list(keep), list(columns), "metric", "value").filter(
        is_finite(F.col("value"))
    )


def fill_missing_cells(
    report: DataFrame, axes: Mapping[str, Iterable[object]], count_cols: Sequence[str]
) -> DataFrame:
    """Left-join the Cartesian product of ``axes`` to ``report``. Added rows have 0 in ``count_cols``, null elsewhere."""
    grid = report.sparkSession.range(1, numPartitions=1)
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return (
        grid.select(*axes).join(report, list(axes), "left").fillna(0, list(count_cols))
    )
