"""Per-group outlier detection.

Statistics are aggregated per group and joined back, so no single task has to process a whole group. They
are computed from ``population``, which lets a caller test raw rows against the statistics of cleaned ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import TOLERANCE, sample_stddev
from fleetgauge.operators.distributions import exact_quantiles
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.workspace import materialize


def zscore_outliers(
    df: DataFrame,
    population: DataFrame,
    keys: Sequence[str],
    column: str,
    n_sigma: float = 3.0,
) -> DataFrame:
    """Return rows more than ``n_sigma`` sample standard deviations from their group's mean, with the signed ``z``."""
    value = F.col(column)
    group_stats = population.groupBy(*keys).agg(
        F.avg(value).alias("_mean"), sample_stddev(value).alias("_sd")
    )
    scored = skew_aware_join(
        df, materialize(group_stats.filter(F.col("_sd") > 0)), keys, "inner"
    )
    scored = scored.withColumn("z", F.try_divide(value - F.col("_mean"), F.col("_sd")))
    return scored.filter(F.abs("z") > n_sigma + TOLERANCE).select(*df.columns, "z")


def iqr_outliers(
    df: DataFrame,
    population: DataFrame,
    keys: Sequence[str],
    column: str,
    multiplier: float = 1.5,
) -> DataFrame:
    """Return rows more than ``multiplier`` IQRs outside the quartiles, adding ``q1``, ``q3`` and ``side``."""
    quartiles = exact_quantiles(
        population, keys, column, {"q1": 0.25, "q3": 0.75}
    ).drop("n")
    value = F.col(column)
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = multiplier * (q3 - q1)
    side = F.when(q1 - margin - value > TOLERANCE, "low").when(
        value - (q3 + margin) > TOLERANCE, "high"
    )
    flagged = skew_aware_join(df, materialize(quartiles), keys, "inner").select(
        *df.columns, q1, q3, side.alias("side")
    )
    return flagged.filter(F.col("side").isNotNull())


def mahalanobis_scores(
    df: DataFrame,
    population: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    min_rows: int,
    regularization: float,
) -> DataFrame:
    """Add ``score``, the squared Mahalanobis distance of ``(x, y)``, keeping groups with at least ``min_rows`` rows.

    ``regularization`` is added to both variances, which keeps the covariance matrix of a constant group invertible.
    """
    group_stats = population.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.avg(x).alias("_mean_x"),
        F.avg(y).alias("_mean_y"),
        (F.var_samp(x) + regularization).alias("_xx"),
        (F.var_samp(y) + regularization).alias("_yy"),
        F.covar_samp(x, y).alias("_xy"),
    )
    dx = F.col(x) - F.col("_mean_x")
    dy = F.col(y) - F.col("_mean_y")
    var_x = F.col("_xx")
    var_y = F.col("_yy")
    cov_xy = F.col("_xy")
    score = (var_y * dx * dx - 2 * cov_xy * dx * dy + var_x * dy * dy) / (
        var_x * var_y - cov_xy * cov_xy
    )
    fitted = materialize(group_stats.filter(F.col("_n") >= min_rows).drop("_n"))
    return skew_aware_join(df, fitted, keys, "inner").select(
        *df.columns, score.alias("score")
    )
