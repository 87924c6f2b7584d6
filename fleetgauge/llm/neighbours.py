"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a sample so that their posting lists are roughly equal in size, and vectors near
a cluster boundary are replicated to each nearby list. A query searches the centroid graph and probes
the lists whose centroid distance is within a given ratio of the nearest. An extra coordinate projects
all vectors onto a sphere, which reduces inner product search to nearest neighbour search.

Posting lists and queries are cogrouped in tiles of bounded size. Oversized or frequently probed lists
are split into several tiles, so skew is handled without truncation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_list_array,
    changes,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranks_in_runs,
)
from fleetgauge.llm.centroid_graph import (
    POINT_BATCH_SIZE,
    CentroidGraph,
    fit_balanced_centroids,
    distance_ratios,
)
from fleetgauge.workspace import materialize_step

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PARTIAL_RESULT_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_MIN_VECTORS_PER_LIST = 16
_POSTING_BEAM, _QUERY_BEAM = 8, 32

# Query ids, vector ids and their inner products.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]
_EMPTY_PAIRS = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


@dataclass(frozen=True)
class PostingIndex:
    """Inverted index of vectors by centroid.

    ``vectors`` is a materialized table of ``vec_id``, ``embedding`` and ``lists``. The first entry of ``lists``
    is the vector's primary (home) posting list.
    """

    vectors: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    home_sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.graph.centroids.shape[1] - 1


def build_index(
    vectors: DataFrame,
    max_replicas: int = 4,
    boundary_ratio: float = 1.03,
    sample_values: int = 1 << 23,
) -> PostingIndex:
    """Assign each vector to its nearest list and others within ``boundary_ratio``, up to ``max_replicas`` in total.

    About ``2 * sqrt(n)`` centroids are fitted for ``n`` vectors, on a sample of at most ``sample_values``
    components. Rows are dropped if the id is null, or if the vector is null, is zero, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    valid_df = materialize_step(_prepare_vectors(vectors))
    dimension_stats = valid_df.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("count"), F.max("norm")
    )
    dimensions, count, max_norm = dimension_stats.orderBy(
        F.desc("count"), "size"
    ).first() or (1, 0, 1.0)
    valid_df = valid_df.filter(F.size("embedding") == dimensions).drop("norm")

    def project_to_sphere(matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / max_norm
        return np.column_stack(
            [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(0))]
        ).astype(np.float32)

    sample_size = max(1, sample_values // dimensions)
    sample_key = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / 2**53
    sample = (
        valid_df.withColumn("draw", sample_key)
        .filter(F.col("draw") * count < sample_size)
        .limit(sample_size)
        .toArrow()
    )
    points = project_to_sphere(
        from_list_array(sample.sort_by("draw")["embedding"])[0].reshape(-1, dimensions)
    )
    num_lists = min(2 * math.isqrt(count), len(points) // _MIN_VECTORS_PER_LIST)
    centroids = (
        fit_balanced_centroids(points, num_lists)
        if num_lists
        else np.zeros((1, dimensions + 1), np.float32)
    )
    graph = CentroidGraph(np.unique(centroids, axis=0))

    def select_posting_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, nodes, ratios = graph.search(
            project_to_sphere(matrix), max(_POSTING_BEAM, max_replicas)
        )
        selected = (ranks_in_runs(rows) < max_replicas) & (ratios <= boundary_ratio)
        return rows[selected], nodes[selected]

    indexed_df = _assign_posting_lists(valid_df, select_posting_lists)
    return PostingIndex(
        indexed_df, graph, *_count_per_list(indexed_df, len(graph.centroids))
    )


def tune_pruning_ratio(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 256,
) -> float:
    """Return the smallest pruning ratio that reaches ``target_recall``.

    Recall is measured against brute-force search on at most ``sample_size`` queries.
    """
    sample = (
        _prepare_queries(queries, index)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample) or index.home_sizes.sum() < 2:
        return 1.0
    sample = sample.sort_by("vec_id")
    ground_truth = F.broadcast(_exact_neighbours(index.vectors, sample, k))
    neighbours = (
        index.vectors.join(ground_truth, "vec_id").select("query_id", "lists").toArrow()
    )

    points, (list_ids, offsets) = _project_queries(
        _to_embedding_matrix(sample)
    ), from_list_array(neighbours["lists"])
    rows, nodes, _ = index.graph.search(points, _QUERY_BEAM)
    nearest_distances = index.graph.distances(points, rows, nodes)[changes(rows)]
    rows = np.searchsorted(
        sample["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
    )[offsets_to_row_indices(offsets)]
    ratios = distance_ratios(
        index.graph.distances(points, rows, list_ids), nearest_distances[rows]
    )
    return float(
        np.quantile(
            np.minimum.reduceat(ratios, offsets[:-1]), target_recall, method="higher"
        )
    )


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    ratio: float,
    tile_vectors: int = 2048,
    tile_queries: int = 1024,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours (all, if fewer exist), excluding its own id.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision;
    ties go to the smaller id. Queries are filtered and deduplicated as in :func:`build_index`. Each query probes
    the lists within ``ratio``, plus as many of the next nearest as it needs to cover ``k`` other vectors.
    """
    graph, home_sizes = index.graph, index.home_sizes
    beam_width = max(_QUERY_BEAM, k + 1) + np.count_nonzero(home_sizes == 0)

    def select_probe_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, nodes, ratios = graph.search(_project_queries(matrix), beam_width, ratio)
        cumulative_sizes = lengths_to_offsets(home_sizes[nodes])[:-1]
        selected = (ratios <= ratio) | (
            cumulative_sizes - cumulative_sizes[np.searchsorted(rows, rows)] <= k
        )
        return rows[selected], nodes[selected]

    def search_tile(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        return pa.table(_pack_pairs(_find_top_k_pairs(query_rows, vector_rows, k)))

    probes = _assign_posting_lists(_prepare_queries(queries, index), select_probe_lists)
    probe_counts, _ = _count_per_list(probes, len(home_sizes))
    tile_counts = {
        "pages": -(-index.list_sizes // tile_vectors),
        "blocks": -(-probe_counts // tile_queries),
    }
    tile_counts = queries.sparkSession.createDataFrame(
        pa.table({"list": np.arange(len(probe_counts), dtype=np.int32), **tile_counts})
    )
    tile_counts = F.broadcast(tile_counts.filter("pages > 0 AND blocks > 0"))

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        """Group each list's rows into tiles, salting on ``salt_col`` and replicating across ``replica_col``."""
        df = df.select("vec_id", "embedding", F.explode("lists").alias("list")).join(
            tile_counts, "list"
        )
        salt = F.pmod(F.xxhash64("vec_id"), F.col(salt_col)).alias(salt_col)
        replica_id = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias(
            replica_col
        )
        return df.select("vec_id", "embedding", "list", salt, replica_id).groupBy(
            "list", "pages", "blocks"
        )

    cogrouped = group_by_tile(probes, "blocks", "pages").cogroup(
        group_by_tile(index.vectors, "pages", "blocks")
    )
    return _merge_partial_results(
        cogrouped.applyInArrow(search_tile, _PARTIAL_RESULT_SCHEMA), k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    df = df.filter(F.col("vec_id").isNotNull() & (norm > 0) & (norm < math.inf))
    return (
        df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("norm", norm)
    )


def _prepare_queries(queries: DataFrame, index: PostingIndex) -> DataFrame:
    return (
        _prepare_vectors(queries)
        .filter(F.size("embedding") == index.dimensions)
        .drop("norm")
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_list_array(rows["embedding"])[0].reshape(len(rows), -1)


def _project_queries(queries: np.ndarray) -> np.ndarray:
    """L2-normalize queries and append a zero coordinate to match the projection of the indexed vectors."""
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    ).astype(np.float32)


def _assign_posting_lists(
    vectors: DataFrame,
    select_lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Materialize the vectors with a ``lists`` column. ``select_lists`` returns aligned row indices and list ids."""

    def add_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), POINT_BATCH_SIZE):
                chunk = batch.slice(start, POINT_BATCH_SIZE)
                rows, list_ids = select_lists(_to_embedding_matrix(chunk))
                offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
                yield chunk.append_column(
                    "lists", to_list_array(list_ids.astype(np.int32), offsets)
                )

    return materialize_step(
        vectors.mapInArrow(
            add_lists, "vec_id long, embedding array<double>, lists array<int>"
        )
    )


def _count_per_list(vectors: DataFrame, num_lists: int) -> np.ndarray:
    """Count the total and primary assignments for each posting list."""
    by_list = vectors.select(F.posexplode("lists").alias("place", "list")).groupBy(
        "list"
    )
    list_stats = by_list.agg(
        F.count("*").alias("all"), F.count_if(F.col("place") == 0).alias("first")
    ).toArrow()
    counts = np.zeros((2, num_lists), np.int64)
    counts[:, list_stats["list"].to_numpy()] = (
        list_stats["all"].to_numpy(),
        list_stats["first"].to_numpy(),
    )
    return counts


def _exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _EMPTY_PAIRS
        for batch in batches:
            top_k = _select_top_k(k, top_k, _find_top_k_pairs(queries, batch, k))
        yield pa.record_batch(_pack_pairs(top_k))

    return _merge_partial_results(
        vectors.select("vec_id", "embedding").mapInArrow(
            search_partition, _PARTIAL_RESULT_SCHEMA
        ),
        k,
    )


def _find_top_k_pairs(
    query_rows: pa.Table, vector_rows: pa.Table | pa.RecordBatch, k: int
) -> _ScoredPairs:
    if not (len(query_rows) and len(vector_rows)):
        return _EMPTY_PAIRS
    query_ids = query_rows["vec_id"].to_numpy()
    ids = vector_rows["vec_id"].to_numpy()
    queries = _to_embedding_matrix(query_rows)
    vectors = _to_embedding_matrix(vector_rows)
    not_self = query_ids[:, None] != ids
    products = np.where(not_self, queries @ vectors.T, -np.inf)
    kth = -min(k, len(ids))
    # Matrix product rounding varies between tiles and would break ties inconsistently, so use it only to select candidates.
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    rows, columns = np.nonzero(
        not_self
        & (products >= (np.partition(products, kth)[:, kth] - tolerance)[:, None])
    )
    scores = np.zeros(len(rows))
    for query_components, vector_components in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_components.take(rows) * vector_components.take(columns)
    return _select_top_k(k, (query_ids[rows], ids[columns], scores))


def _select_top_k(k: int, *candidates: _ScoredPairs) -> _ScoredPairs:
    """Return the top ``k`` distinct pairs for each query, sorted by query and rank."""
    query_ids, ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ids, -scores, query_ids))
    order = order[changes(query_ids[order]) | changes(ids[order])]
    order = order[ranks_in_runs(query_ids[order]) < k]
    return query_ids[order], ids[order], scores[order]


def _pack_pairs(pairs: _ScoredPairs) -> dict:
    query_ids, ids, scores = pairs
    offsets = np.append(np.flatnonzero(changes(query_ids)), len(ids))
    return {
        "query_id": query_ids[offsets[:-1]],
        "ids": to_list_array(ids, offsets),
        "scores": to_list_array(scores, offsets),
    }


def _merge_partial_results(partial_results: DataFrame, k: int) -> DataFrame:
    def to_ranked_batch(
        query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        ranks = ranks_in_runs(query_ids).astype(np.int32) + 1
        return pa.record_batch(
            {"query_id": query_ids, "rank": ranks, "vec_id": ids, "score": scores}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = _EMPTY_PAIRS
        for batch in batches:
            (ids, offsets), (scores, _) = from_list_array(
                batch["ids"]
            ), from_list_array(batch["scores"])
            top_k = _select_top_k(
                k,
                pending,
                (
                    batch["query_id"].to_numpy()[offsets_to_row_indices(offsets)],
                    ids,
                    scores,
                ),
            )
            last_query_start = np.searchsorted(top_k[0], top_k[0][-1])
            yield to_ranked_batch(*(values[:last_query_start] for values in top_k))
            pending = tuple(values[last_query_start:] for values in top_k)
        yield to_ranked_batch(*pending)

    return (
        partial_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _RESULT_SCHEMA)
    )
