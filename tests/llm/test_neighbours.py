"""Tests for nearest-neighbour search over posting lists, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import jobs
from fleetgauge.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from fleetgauge.llm.neighbours import build_index, search, tune_pruning_ratio
from tests.llm.corpus import collect_records

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(
    results: list[dict], embeddings: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, counting ties with the true ``k``-th score as hits. Assert that scores are true inner products."""
    exact_scores = embeddings[query_ids] @ embeddings.T
    exact_scores[np.arange(len(query_ids)), query_ids] = -np.inf
    kth_scores = dict(zip(query_ids, np.sort(exact_scores)[:, -k]))
    assert (
        len({(row["query_id"], row["vec_id"]) for row in results})
        == len(results)
        == k * len(query_ids)
    )
    assert all(
        math.isclose(
            row["score"], embeddings[row["query_id"]] @ embeddings[row["vec_id"]]
        )
        for row in results
    )
    return sum(
        row["score"] >= kth_scores[row["query_id"]] - 1e-9 for row in results
    ) / len(results)


def test_centroids_balance_posting_lists_on_skewed_data():
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(0, 0.05, (3000, 4)), rng.normal(5, 1, (1000, 4))]
    ).astype(np.float32)
    centroids = fit_balanced_centroids(points, 40)
    list_sizes = np.bincount(
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1), minlength=40
    )
    assert 50 <= list_sizes.min() and list_sizes.max() <= 160


def test_graph_search_finds_centroids_within_pruning_ratio():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(3000, 8)).astype(np.float32)
    points = rng.normal(size=(100, 8)).astype(np.float32)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    expected_pairs = set(
        zip(*np.nonzero(distances <= 1.39 * distances.min(axis=1, keepdims=True)))
    )
    rows, nodes, _ = CentroidGraph(centroids).search(points, beam=16, ratio=1.4)
    assert len(expected_pairs & set(zip(rows, nodes))) >= 0.99 * len(expected_pairs)
    assert len(rows) < 0.02 * distances.size


def test_recall_with_varying_norms_and_one_third_duplicates(spark):
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + rng.normal(
        0, 0.3, (3000, 16)
    )
    embeddings = (
        (embeddings * rng.uniform(0.5, 1, (3000, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )
    embeddings[1000:2000] = 2 * embeddings[0]
    vectors = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "embedding": list(embeddings)})
    )
    index = build_index(vectors, sample_values=16_000)
    queries = vectors.filter("vec_id % 50 = 0")
    assert index.home_sizes.sum() == 3000 < index.list_sizes.sum()

    ratio = tune_pruning_ratio(index, queries, 10, sample_size=30)
    results = collect_records(
        search(index, queries, 10, ratio).orderBy("query_id", "rank")
    )
    assert recall_at_k(results, embeddings, range(0, 3000, 50), 10) >= 0.9
    assert [row["vec_id"] for row in results if row["query_id"] == 1000] == list(
        range(1001, 1011)
    )
    small_tiles_df = search(index, queries, 10, ratio, tile_vectors=100, tile_queries=8)
    assert collect_records(small_tiles_df.orderBy("query_id", "rank")) == results


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, -1.0]),
        (1, [2.0, -1.0]),
        (2, [-1.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_embeddings, start=10), (None, [9.0, 9.0])],
        VECTOR_SCHEMA,
    )
    result_df = search(
        build_index(vectors), vectors.filter("vec_id = 0 OR vec_id >= 10"), 20, 1.0
    )
    assert [tuple(row.values()) for row in collect_records(result_df)] == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_when_candidates_or_queries_are_empty(spark, tmp_path, rows):
    spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS lists"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_records(jobs.nearest_embeddings(spark, str(tmp_path))) == []


def test_recall_on_medium_dataset(spark, medium_tables):
    table = (
        jobs.read_corpus_table(spark, medium_tables, "embeddings")
        .toArrow()
        .sort_by("vec_id")
    )
    embeddings = np.array(table["embedding"].to_pylist())
    assert (
        recall_at_k(
            collect_records(jobs.nearest_embeddings(spark, medium_tables)),
            embeddings,
            range(0, len(embeddings), 20),
            20,
        )
        >= 0.9
    )
