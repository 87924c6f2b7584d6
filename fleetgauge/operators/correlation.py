"""Pairwise column correlation and time series autocorrelation."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.evaluation import all_of
from fleetgauge.functions.numbers import is_finite, pearson
from fleetgauge.operators.distributions import mean_ranks
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.reshaping import unpivot_metrics, fill_missing_cells
from fleetgauge.workspace import materialize


def pearson_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``pearson`` for each column pair, using the rows where both values are finite."""
    pairs = list(itertools.combinations(sorted(columns), 2))
    points = (
        F.struct(
            F.lit(index).alias("pair"),
            F.col(a).cast("double").alias("x"),
            F.col(b).cast("double").alias("y"),
        )
        for index, (a, b) in enumerate(pairs)
    )
    x, y = F.col("x"), F.col("y")
    correlations = (
        df.select(F.inline(F.array(*points)))
        .filter(is_finite(x) & is_finite(y))
        .groupBy("pair")
        .agg(F.count("*").alias("n"), pearson(x, y).alias("pearson"))
    )
    metric_a, metric_b = (F.get(F.lit(list(names)), "pair") for names in zip(*pairs))
    return fill_missing_cells(correlations, {"pair": range(len(pairs))}, ["n"]).select(
        metric_a.alias("metric_a"), metric_b.alias("metric_b"), "n", "pearson"
    )


def spearman_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``spearman`` for each column pair, using the rows where all columns are finite.

    Ranks are computed on the distinct values and joined back, which avoids sorting the input rows.
    """
    ranked = df.select(*(F.col(name).cast("double").alias(name) for name in columns))
    ranked = materialize(
        ranked.filter(all_of(is_finite(F.col(name)) for name in columns))
    )
    ranks = materialize(
        mean_ranks(unpivot_metrics(ranked, columns), ["metric"], "value")
    )
    for name in columns:
        column_ranks = ranks.filter(F.col("metric") == name).select(
            F.col("value").alias(name), "rank"
        )
        ranked = (
            skew_aware_join(ranked, column_ranks, [name], "inner")
            .drop(name)
            .withColumnRenamed("rank", name)
        )
    return pearson_pairs(ranked, columns).withColumnRenamed("pearson", "spearman")


def autocorrelation(
    points: DataFrame,
    keys: Sequence[str],
    step: str,
    column: str,
    max_lag: int,
    min_span: float,
) -> DataFrame:
    """Compute ``n_pairs`` and ``autocorrelation`` per key and ``lag``, pairing values exactly ``lag`` steps apart.

    ``points`` must have one row per key and integer ``step``, so even a hot key's size is bounded by the time range.
    """
    lookback = Window.partitionBy(*keys).orderBy(step).rangeBetween(-max_lag, -1)
    pairs = points.withColumn(
        "past", F.collect_list(F.struct(step, column)).over(lookback)
    )
    pairs = pairs.withColumn("past", F.explode("past"))
    return pairs.groupBy(
        *keys, (F.col(step) - F.col("past")[step]).cast("int").alias("lag")
    ).agg(
        F.count("*").alias("n_pairs"),
        pearson(F.col(column), F.col("past")[column], min_span).alias(
            "autocorrelation"
        ),
    )
