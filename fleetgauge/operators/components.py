"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.workspace import LoopState, compact_partitions, materialize


def connected_components(edge_list: DataFrame, n_nodes: int | None = None) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    The roots themselves are omitted. The iteration count is logarithmic in the length of the longest
    chain, and zero if all edges already point to their roots. ``n_nodes`` is an optional upper bound on
    the node count, used to compact a small graph's intermediate results into few files.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(
        compact_partitions(
            edges.filter(F.col("node") != F.col("root")).distinct(), n_nodes
        )
    )
    loop = LoopState()
    while not _is_star_forest(edges):
        edges = materialize(compact_partitions(_large_star(edges, n_nodes), n_nodes))
        edges = loop.advance(compact_partitions(_small_star(edges, n_nodes), n_nodes))
    return edges


def _large_star(edges: DataFrame, n_nodes: int | None) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    minima = _find_min_neighbours(edges, n_nodes).withColumnRenamed("node", "root")
    return (
        skew_aware_join(edges, minima, ["root"])
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame, n_nodes: int | None) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_aware_join(
        edges, _find_min_neighbours(edges, n_nodes), ["node"], "inner"
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, n_nodes: int | None) -> DataFrame:
    return materialize(
        compact_partitions(
            edges.groupBy("node").agg(F.min("root").alias("least")), n_nodes
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("is_tangled")
    )
    return nodes.filter("is_tangled").isEmpty()
