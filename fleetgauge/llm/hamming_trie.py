"""Hamming distance search over 64-bit values using a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 1 << 16


class BinaryTries:
    """Path-compressed tries, one per run of equal ``groups``, over unsigned ``values`` sorted within each run.

    Node ``i`` is the leaf for value ``i``. Node ``n + i`` is the branch node where values ``i`` and ``i + 1``
    diverge. A node's height is the number of bits below the common prefix of its leaves.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        n = len(values)
        self._values = np.concatenate([values, values[:-1]])
        self._heights = np.concatenate(
            [np.zeros(n, np.uint8), _bit_lengths(values[1:] ^ values[:-1])]
        )
        self._forks = n + np.flatnonzero(groups[1:] == groups[:-1])
        self._zero, self._one = np.zeros((2, 2 * n), np.intp)

        # Build bottom-up: each branch node merges the adjacent subtries on its left and right.
        subtrie_roots = np.arange(n)
        opposite_ends = np.arange(n)
        heights = self._heights[self._forks]
        for height in np.unique(heights):
            branches = self._forks[heights == height]
            left, right = branches - n, branches - n + 1
            self._zero[branches], self._one[branches] = (
                subtrie_roots[left],
                subtrie_roots[right],
            )
            first = opposite_ends[left]
            last = opposite_ends[right]
            subtrie_roots[first] = subtrie_roots[last] = branches
            opposite_ends[first], opposite_ends[last] = last, first

    def self_join(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all leaf pairs in the same trie with a Hamming distance of at most ``max_distance``.

        Node pairs are traversed top-down, starting from the two children of every branch node. A pair is
        pruned as soon as the distance between its prefixes exceeds ``max_distance``.
        """
        stack = [(self._zero[self._forks], self._one[self._forks])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIR_BATCH_SIZE:
                stack.append((a[_PAIR_BATCH_SIZE:], b[_PAIR_BATCH_SIZE:]))
                a, b = a[:_PAIR_BATCH_SIZE], b[:_PAIR_BATCH_SIZE]
            swapped = self._heights[a] < self._heights[b]
            higher = np.where(swapped, b, a)
            lower = np.where(swapped, a, b)
            remaining_bits = self._heights[higher]
            within_distance = (
                np.bitwise_count((self._values[a] ^ self._values[b]) >> remaining_bits)
                <= max_distance
            )
            is_match = within_distance & (remaining_bits == 0)
            should_expand = within_distance & (remaining_bits > 0)
            if is_match.any():
                yield a[is_match], b[is_match]
            if should_expand.any():
                branches = higher[should_expand]
                stack.append(
                    (
                        np.append(self._zero[branches], self._one[branches]),
                        np.tile(lower[should_expand], 2),
                    )
                )


def find_component_roots(
    values: np.ndarray, groups: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each value's connected component. Components never span groups."""
    roots = np.arange(len(values))
    for a, b in BinaryTries(values, groups).self_join(max_distance):
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
    return roots


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)
