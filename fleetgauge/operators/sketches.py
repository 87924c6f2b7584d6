"""Approximate aggregations and sampling with bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.profiling import top_per_group

# 2^14 registers give distinct counts a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def estimate_distinct(value: Column) -> Column:
    """Return an aggregate for the approximate number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(value))


def column_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count ``n_values`` and ``approx_distinct``, without shuffling input rows."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            estimate_distinct(F.col(name)).alias("approx_distinct"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def approximate_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact count ``n`` and an ``estimate``, always an input value, per group and percentile ``pct``."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    group_stats = df.groupBy(*keys).agg(
        F.count(column).alias("n"), estimates.alias("estimate")
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    return group_stats.select(*keys, "n", F.inline(pairs)).select(
        *keys, "pct", "n", "estimate"
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys that account for at least ``min_share`` of the rows, with counts ``n`` and ``n_total``.

    A frequent-items sketch with ``2 / min_share`` counters finds the candidates, and a second pass counts
    only those. The result is exact, although no task keeps a count for every key.
    """
    keys = df.select(key).filter(F.col(key).isNotNull())
    candidates = keys.freqItems([key], min_share / 2).first()[0]
    counts = keys.groupBy(
        F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    ).agg(F.count("*").alias("n"))
    with_total = counts.agg(
        F.collect_list(F.struct(key, "n")).alias("candidates"),
        F.sum("n").alias("n_total"),
    )
    return with_total.select(F.inline("candidates"), "n_total").filter(
        F.col(key).isNotNull() & (F.col("n") / F.col("n_total") >= min_share)
    )


def stratified_sample(
    df: DataFrame, stratum: str, row_id: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, adding ``weight``, the number of rows each one represents.

    The rows with the lowest id hashes are selected, so the sample is deterministic across row orders and task retries.
    """
    sample = top_per_group(
        df, [stratum], [F.xxhash64(F.lit(seed), row_id), F.col(row_id)], sample_size
    )
    weights = df.groupBy(F.col(stratum).alias("_stratum")).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    return sample.join(weights, F.col(stratum).eqNullSafe(F.col("_stratum"))).select(
        *df.columns, "weight"
    )
