"""Balanced clustering of a sample, and an in-memory graph for approximate nearest-centroid search."""

from __future__ import annotations

import numpy as np

from fleetgauge.llm.arrays import changes, ranks_in_runs

POINT_BATCH_SIZE = 512
_NEAREST_LINKS = 32
_ENTRY_POINTS = 16
_BISECTION_ROUNDS = 10
_PAIR_BATCH_SIZE = 1 << 12
# Each search candidate is packed into one integer sort key: point index, 31 distance bits, then centroid index.
_NODE_BITS = 22
_POINT_SHIFT = _NODE_BITS + 31


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using bisecting k-means with proportional splits."""
    if k == 1:
        return points.mean(axis=0, keepdims=True)
    left_k = k // 2
    split_index = len(points) * left_k // k
    left = points[:split_index]
    right = points[split_index:]
    for _ in range(_BISECTION_ROUNDS):
        order = np.argpartition(
            points @ (right.mean(axis=0) - left.mean(axis=0)), split_index
        )
        left = points[order[:split_index]]
        right = points[order[split_index:]]
    return np.vstack(
        [
            fit_balanced_centroids(left, left_k),
            fit_balanced_centroids(right, k - left_k),
        ]
    )


class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip links at index offsets 1, 2, 4, ... to keep it connected."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        num_nodes = len(centroids)
        sq_norms = np.square(centroids).sum(axis=1)
        k = min(_NEAREST_LINKS, num_nodes - 1)
        blocks = np.array_split(centroids, num_nodes // POINT_BATCH_SIZE + 1)
        nearest = [
            np.argpartition(sq_norms - 2 * block @ centroids.T, k)[:, : k + 1].copy()
            for block in blocks
        ]
        skip_links = (
            np.arange(num_nodes)[:, None] + (1 << np.arange(num_nodes.bit_length()))
        ) % num_nodes
        self._links = np.hstack([np.vstack(nearest), skip_links]).astype(np.int32)
        self._entries = np.unique(
            np.linspace(0, num_nodes - 1, _ENTRY_POINTS, dtype=np.int64)
        )

    def distances(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the Euclidean distance from each of ``points[rows]`` to the corresponding centroid in ``nodes``."""
        sq_distances = np.empty(len(rows), np.float32)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            differences = points.take(rows[batch], axis=0) - self.centroids.take(
                nodes[batch], axis=0
            )
            sq_distances[batch] = np.einsum("ij,ij->i", differences, differences)
        return np.sqrt(sq_distances)

    def search(
        self, points: np.ndarray, beam: int, ratio: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a vectorised best-first search for up to ``POINT_BATCH_SIZE`` points.

        Expands each point's ``beam`` nearest centroids found so far, plus any within ``ratio`` times the
        nearest distance. Returns those candidates, nearest first, as arrays of point indices,
        centroid indices, and distance ratios relative to the nearest centroid.
        """
        num_nodes = len(self.centroids)
        visited, expanded = np.zeros((2, len(points) * num_nodes), bool)
        frontier = (np.arange(len(points))[:, None] * num_nodes + self._entries).ravel()
        candidates = np.zeros(0, np.int64)
        while True:
            visited[frontier] = True
            rows, nodes = np.divmod(frontier, num_nodes)
            distance_bits = (
                self.distances(points, rows, nodes).view(np.int32).astype(np.int64)
            )
            candidates = np.sort(
                np.append(
                    candidates,
                    rows << _POINT_SHIFT | distance_bits << _NODE_BITS | nodes,
                )
            )
            ranks = ranks_in_runs(candidates >> _POINT_SHIFT)
            distances = (
                (candidates >> _NODE_BITS & 0x7FFFFFFF)
                .astype(np.int32)
                .view(np.float32)
            )
            ratios = distance_ratios(
                distances, distances[np.arange(len(candidates)) - ranks]
            )
            keep_mask = (ranks < beam) | (ratios <= ratio)
            candidates = candidates[keep_mask]
            rows = candidates >> _POINT_SHIFT
            nodes = candidates & ((1 << _NODE_BITS) - 1)
            is_unexpanded = ~expanded[rows * num_nodes + nodes]
            expanded[rows * num_nodes + nodes] = True
            frontier = (
                rows[is_unexpanded, None] * num_nodes
                + self._links[nodes[is_unexpanded]]
            ).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            if not len(frontier):
                return rows, nodes, ratios[keep_mask]
            frontier = frontier[changes(frontier)]


def distance_ratios(distances: np.ndarray, nearest_distances: np.ndarray) -> np.ndarray:
    """Return ratios to the nearest distance, smoothed to stay finite when a point coincides with a centroid."""
    return (distances + 1e-3) / (nearest_distances + 1e-3)
