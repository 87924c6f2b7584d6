"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import (
    TOLERANCE,
    is_finite,
    value_range,
    weighted_mean,
)
from fleetgauge.operators.groups import fit_by_group_size, register_pickle_by_value
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.workspace import LoopState, materialize

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "n_kept bigint, n_removed bigint, passes int, mean double, sd double, least double, greatest double"


def sigma_clip(df: DataFrame, key: str, column: str, n_sigma: float = 3.0) -> DataFrame:
    """Iteratively remove values more than ``n_sigma`` sample standard deviations from their group's mean.

    Null keys and non-finite values are ignored. Returns ``n_kept``, ``n_removed``, the number of ``passes``
    that removed a value, and the ``mean``, ``sd``, ``least`` and ``greatest`` of the remaining values.
    The input is pre-aggregated into value counts, which reduces even a high-volume sensor to few rows.
    """
    if n_sigma < 1:
        raise ValueError("below one deviation, a pass could remove every value")
    values = df.select(key, F.col(column).alias("value")).filter(
        F.isnotnull(key) & is_finite(F.col("value"))
    )
    counts = values.groupBy(key, "value").agg(F.count("*").alias("n"))

    def clip_in_memory(small_df: DataFrame) -> DataFrame:
        groups = small_df.groupBy(key).agg(
            F.collect_list(F.struct("value", "n")).alias("counts")
        )
        schema = f"{key} {dict(small_df.dtypes)[key]}, {_RESULT_SCHEMA}"
        return groups.mapInArrow(
            lambda batches: (_clip_groups(batch, key, n_sigma) for batch in batches),
            schema,
        )

    return fit_by_group_size(
        counts,
        key,
        clip_in_memory,
        lambda large_df: _clip_distributed(large_df, key, n_sigma),
    )


def _clip_groups(groups: pa.RecordBatch, key: str, n_sigma: float) -> pa.RecordBatch:
    """Apply vectorized sigma clipping to all groups in an Arrow batch."""
    group_idx = pc.list_parent_indices(groups["counts"]).to_numpy()
    values, counts = (
        field.to_numpy() for field in pc.list_flatten(groups["counts"]).flatten()
    )
    n_total = np.bincount(group_idx, counts)
    passes = np.zeros(len(groups), np.int32)
    while True:
        n = np.bincount(group_idx, counts)
        group_starts = np.searchsorted(group_idx, np.arange(len(groups)))
        min_value = np.minimum.reduceat(values, group_starts)
        max_value = np.maximum.reduceat(values, group_starts)
        mean = np.clip(
            np.bincount(group_idx, counts * values) / n, min_value, max_value
        )
        distance = np.abs(values - mean[group_idx])
        sd = np.sqrt(
            np.bincount(group_idx, counts * distance**2) / np.maximum(n - 1, 1)
        )
        is_outlier = distance > n_sigma * sd[group_idx] + TOLERANCE
        if not is_outlier.any():
            break
        passes[np.unique(group_idx[is_outlier])] += 1
        group_idx = group_idx[~is_outlier]
        values = values[~is_outlier]
        counts = counts[~is_outlier]
    return pa.record_batch(
        {
            key: groups[key],
            "n_kept": n.astype(np.int64),
            "n_removed": (n_total - n).astype(np.int64),
            "passes": passes,
            "mean": mean,
            "sd": pa.array(sd, mask=n < 2),
            "least": min_value,
            "greatest": max_value,
        }
    )


def _clip_distributed(counts: DataFrame, key: str, n_sigma: float) -> DataFrame:
    """Run sigma clipping as Spark jobs. Converged groups are excluded from later passes."""
    value = F.col("value")
    mean = F.col("mean")
    n_kept = F.sum("n")
    threshold = n_sigma * F.coalesce("sd", F.lit(0.0)) + TOLERANCE
    min_value = F.col("least")
    max_value = F.col("greatest")
    has_outliers = (min_value < max_value) & (
        F.greatest(max_value - mean, mean - min_value) > threshold
    )
    sd = F.when(
        value_range(value) > 0,
        F.sqrt(F.sum(F.col("n") * F.pow(value - mean, 2)) / (n_kept - 1)),
    )

    converged = []
    remaining = counts
    loop = LoopState()
    for passes in itertools.count():
        means = materialize(
            remaining.groupBy(key).agg(weighted_mean(value, F.col("n")).alias("mean"))
        )
        statistics = materialize(
            skew_aware_join(remaining, means, [key], "inner")
            .groupBy(key, "mean")
            .agg(
                n_kept.alias("n_kept"),
                sd.when(n_kept > 1, 0.0).alias("sd"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
        )
        converged.append(
            statistics.filter(~has_outliers).withColumn("passes", F.lit(passes))
        )
        unconverged = statistics.filter(has_outliers)
        if unconverged.isEmpty():
            break
        inliers = skew_aware_join(remaining, unconverged, [key], "inner").filter(
            F.abs(value - mean) <= threshold
        )
        remaining = loop.advance(inliers.select(*counts.columns))

    totals = counts.groupBy(key).agg(F.sum("n").alias("n_total"))
    results = functools.reduce(DataFrame.unionByName, converged).join(totals, key)
    return results.withColumn("n_removed", F.col("n_total") - F.col("n_kept")).drop(
        "n_total"
    )
