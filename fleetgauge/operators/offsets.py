"""Estimate each member's constant offset from its group's time-varying level.

The offsets and levels minimize ``sum((value - level - offset)^2) + sum(offset^2)``. The optimal level
at each step is the mean of its offset-corrected values, which reduces the problem to the linear system

    offset + sum_deviations(offset) = sum_deviations(value)

where ``sum_deviations`` sums a member's deviations from the step mean over all its steps. The system
is diagonally dominant with a margin of 1 in every row, so the maximum absolute residual bounds the
error of each offset. The conjugate gradient method iterates until that residual is within tolerance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.groups import fit_by_group_size, register_pickle_by_value
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.workspace import LoopState, materialize

register_pickle_by_value(__name__)


def fit_offsets(
    points: DataFrame, group: str, member: str, step: str, column: str, tolerance: float
) -> DataFrame:
    """Return each member's point count ``n`` and its ``offset``, accurate to within ``tolerance``.

    The ``group``, ``member`` and ``step`` columns must be non-null integers.
    """
    renamed = points.select(group, member, step, column).toDF(
        "group", "member", "step", "value"
    )

    def solve_in_memory(small_df: DataFrame) -> DataFrame:
        schema = "group bigint, member bigint, n bigint, offset double"
        return small_df.groupBy("group").applyInArrow(
            lambda table: _solve_group(table, tolerance), schema
        )

    fitted = fit_by_group_size(
        renamed,
        "group",
        solve_in_memory,
        lambda large_df: _solve_distributed(large_df, tolerance),
    )
    return fitted.withColumnsRenamed({"group": group, "member": member})


def _solve_group(points: pa.Table, tolerance: float) -> pa.Table:
    members, member_idx, n = np.unique(
        points["member"].to_numpy(), return_inverse=True, return_counts=True
    )
    _, step_idx, step_counts = np.unique(
        points["step"].to_numpy(), return_inverse=True, return_counts=True
    )

    def sum_deviations(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            member_idx, values - (np.bincount(step_idx, values) / step_counts)[step_idx]
        )

    offset = np.zeros(len(members))
    residual = sum_deviations(points["value"].to_numpy())
    direction = residual / (n + 1)
    while np.abs(residual).max() > tolerance:
        matvec = direction + sum_deviations(direction[member_idx])
        rho = residual**2 @ (1 / (n + 1))
        alpha = rho / (direction @ matvec)
        offset = offset + alpha * direction
        residual = residual - alpha * matvec
        direction = residual / (n + 1) + residual**2 @ (1 / (n + 1)) / rho * direction
    return pa.table(
        {
            "group": pa.repeat(points["group"][0], len(members)),
            "member": members,
            "n": n,
            "offset": offset,
        }
    )


def _solve_distributed(points: DataFrame, tolerance: float) -> DataFrame:
    """Run conjugate gradient as Spark jobs, solving all groups as one system. Only scalars are collected."""
    offset, residual, direction, matvec = map(
        F.col, ("offset", "residual", "direction", "image")
    )
    preconditioned = residual / (F.col("n") + 1)
    state = _sum_deviations(points).withColumnRenamed("departure", "residual")
    state = materialize(
        state.withColumns({"offset": F.lit(0.0), "direction": F.lit(0.0)})
    )
    rho, loop = 1.0, LoopState()
    while True:
        max_residual, new_rho = state.agg(
            F.max(F.abs(residual)), F.sum(residual * preconditioned)
        ).first()
        if max_residual <= tolerance:
            return state.select("group", "member", "n", "offset")
        state = state.withColumn(
            "direction", preconditioned + new_rho / rho * direction
        )
        rho = new_rho
        joined = skew_aware_join(
            points.drop("value"),
            state.select("member", direction.alias("value")),
            ["member"],
            "inner",
        )
        state = state.join(
            _sum_deviations(joined).select("member", "departure"), "member"
        )
        state = loop.advance(
            state.withColumn("image", direction + F.col("departure")).drop("departure")
        )
        alpha = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "offset": offset + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )


def _sum_deviations(points: DataFrame) -> DataFrame:
    means = materialize(
        points.groupBy("group", "step").agg(F.avg("value").alias("mean"))
    )
    return (
        skew_aware_join(points, means, ["group", "step"], "inner")
        .groupBy("group", "member")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("value") - F.col("mean")).alias("departure"),
        )
    )
