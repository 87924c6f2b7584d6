"""Deterministic k-means on top of Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.workspace import materialize

# Spark ML samples initial centroids per partition. For reproducible results, partitioning must
# depend only on the data, not on the Spark cluster or the file layout.
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000

# Round features so that floating-point error from summation order cannot affect cluster assignment.
DECIMALS = 9

# A fit has converged once no centroid moves further than this.
CONVERGENCE_TOLERANCE = 0.01
_NO_LIMIT = 2**31 - 1


def kmeans(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], k: int, starts: int = 3
) -> DataFrame:
    """Add a zero-based ``cluster_id`` using the best of ``starts`` initializations, each run to convergence.

    No cluster is empty, and there are fewer than ``k`` only if there are fewer distinct points.
    """
    df = materialize(df)
    n_rows = df.count()
    if n_rows == 0:
        return df.withColumn("cluster_id", F.lit(0))
    point = [F.round(name, DECIMALS) for name in features]
    partitioned = df.repartition(
        max(MIN_PARTITIONS, n_rows // ROWS_PER_PARTITION), *keys
    ).sortWithinPartitions(*keys)
    vectors = materialize(
        partitioned.select(array_to_vector(F.array(*point)).alias("features"))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=_NO_LIMIT).fit(
            vectors
        )

    with ThreadPoolExecutor(starts) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(fit), seed)
            for seed in range(starts)
        ]
    best = min(
        (future.result() for future in futures),
        key=lambda model: float(f"{model.summary.trainingCost:.9g}"),
    )
    centroids = _reseed_empty_clusters(
        df, point, [centroid.tolist() for centroid in best.clusterCenters()], k
    )
    return df.withColumn(
        "cluster_id", _nearest_centroid(point, sorted(centroids))["cluster_id"]
    )


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    def build_candidate(cluster_id: int, centroid: Sequence[float]) -> Column:
        squared_distance = sum(
            F.pow(value - coordinate, 2) for value, coordinate in zip(point, centroid)
        )
        return F.struct(
            squared_distance.alias("squares"), F.lit(cluster_id).alias("cluster_id")
        )

    return F.array_min(
        F.array(
            *(
                build_candidate(cluster_id, centroid)
                for cluster_id, centroid in enumerate(centroids)
            )
        )
    )


def _reseed_empty_clusters(
    df: DataFrame, point: Sequence[Column], centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Replace the centroids of empty clusters with the points farthest from their nearest centroid."""
    while True:
        assigned = df.select(
            F.array(*point).alias("point"),
            _nearest_centroid(point, centroids).alias("nearest"),
        )
        farthest = dict(
            assigned.groupBy("nearest.cluster_id")
            .agg(F.max(F.struct("nearest.squares", "point")))
            .collect()
        )
        centroids = [centroids[cluster_id] for cluster_id in sorted(farthest)]
        squared_distance, farthest_point = max(farthest.values())
        if len(centroids) == k or squared_distance == 0:
            return centroids
        centroids.append(farthest_point)
