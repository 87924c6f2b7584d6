"""Group correlated series without materializing a row for each pair.

The series in each scope are hashed into blocks of bounded size, and each pair of blocks forms a tile. A task
correlates a whole tile with a few matrix products and returns one row per linked series. This distributes
the quadratic work of a large scope evenly, and the result is exact: no candidate pair is skipped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.components import connected_components
from fleetgauge.operators.groups import register_pickle_by_value
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.session import parallelism
from fleetgauge.workspace import materialize

register_pickle_by_value(__name__)

BLOCK_SIZE = 256


class CorrelationCriteria(NamedTuple):
    """Thresholds for linking two series: shared step count, and value range and correlation over those steps."""

    min_shared: int
    min_span: float
    min_correlation: float


def find_correlated_groups(
    points: DataFrame,
    scope: str,
    key: str,
    step: str,
    column: str,
    criteria: CorrelationCriteria,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``n_links`` and ``group_id`` for each integer ``key`` correlated with another in its ``scope``.

    ``group_id`` is the smallest key in the connected component. ``points`` has one row per key and
    ``step``, so the length of a series is bounded by the time range.
    """
    series = points.groupBy(scope, F.col(key).alias("id")).agg(
        F.collect_list(F.struct(step, column)).alias("points")
    )
    series = materialize(
        series.filter(F.size("points") >= criteria.min_shared).select(
            scope,
            "id",
            F.col("points")[step].alias("steps"),
            F.col("points")[column].alias("values"),
        )
    )
    n_blocks = materialize(
        series.groupBy(scope).agg(F.ceil(F.count("*") / block_size).alias("n_blocks"))
    )
    tiles = (
        skew_aware_join(series, n_blocks, [scope], "inner")
        .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce these partitions.
        .repartition(parallelism(points.sparkSession), scope, "left", "right")
        .groupBy(scope, "left", "right")
    )
    linked = materialize(
        tiles.applyInArrow(
            lambda tile: _correlate_tile(tile, criteria),
            "id bigint, n bigint, least bigint",
        )
    )
    components = connected_components(linked.select("id", "least")).withColumnRenamed(
        "node", "id"
    )
    return (
        linked.groupBy("id")
        .agg(F.sum("n").alias("n_links"))
        .join(components, "id", "left")
        .select(
            F.col("id").alias(key),
            "n_links",
            F.coalesce("root", "id").alias("group_id"),
        )
    )


def _correlate_tile(tile: pa.Table, criteria: CorrelationCriteria) -> pa.Table:
    """Return each linked series' link count and the smallest id in its connected component within this tile."""
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    steps, step_indices = np.unique(
        pc.list_flatten(tile["steps"]).to_numpy(), return_inverse=True
    )
    values = np.full((len(ids), len(steps)), np.nan)
    values[pc.list_parent_indices(tile["steps"]).to_numpy(), step_indices] = (
        pc.list_flatten(tile["values"]).to_numpy()
    )

    adjacency = np.zeros((len(ids), len(ids)), dtype=bool)
    adjacency[np.ix_(left, right)] = _are_correlated(
        values[left], values[right], criteria
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    labels, previous_labels = ids, None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return pa.table({"id": ids, "n": adjacency.sum(axis=1), "least": labels}).filter(
        adjacency.any(axis=1)
    )


def _are_correlated(
    left: np.ndarray, right: np.ndarray, criteria: CorrelationCriteria
) -> np.ndarray:
    """Return a mask of the ``left`` and ``right`` row pairs that meet ``criteria``. NaN marks a missing step."""
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    n_shared = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    n = np.maximum(n_shared, 1)
    xx = sum_sq_x - sum_x**2 / n
    yy = sum_sq_y - sum_y**2 / n
    xy = x @ y.T - sum_x * sum_y / n

    # These sums are numerically unstable if a series is nearly constant over the shared steps,
    # so those pairs are recomputed directly.
    is_flat = (xx < 1e-6 * sum_sq_x + n * criteria.min_span**2) | (
        yy < 1e-6 * sum_sq_y + n * criteria.min_span**2
    )
    is_candidate = n_shared >= criteria.min_shared
    is_correlated = is_candidate & (
        xy >= criteria.min_correlation * np.sqrt(np.abs(xx * yy))
    )
    for row in np.flatnonzero((is_candidate & is_flat).any(axis=1)):
        right_indices = np.flatnonzero(is_candidate[row] & is_flat[row])
        is_correlated[row, right_indices] = _are_correlated_direct(
            left[row], right[right_indices], criteria
        )
    return is_correlated


def _are_correlated_direct(
    series: np.ndarray, candidates: np.ndarray, criteria: CorrelationCriteria
) -> np.ndarray:
    is_shared = np.isfinite(series) & np.isfinite(candidates)
    x, y = (np.where(is_shared, side, np.nan) for side in (series, candidates))
    x, y = (side - np.nanmean(side, axis=1, keepdims=True) for side in (x, y))
    span = np.minimum(
        *(np.nanmax(side, axis=1) - np.nanmin(side, axis=1) for side in (x, y))
    )
    xx, yy, xy = (np.nansum(product, axis=1) for product in (x * x, y * y, x * y))
    return (span >= criteria.min_span) & (
        xy >= criteria.min_correlation * np.sqrt(xx * yy)
    )
