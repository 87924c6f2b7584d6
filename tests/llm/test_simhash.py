"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from fleetgauge.llm.hamming_trie import BinaryTries, find_component_roots
from fleetgauge.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lowercase_words,
    generate_text,
    collect_records,
)


def plain_fingerprint(text: str | None) -> int:
    words = lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_cluster_roots(hashes: np.ndarray, max_distance: int) -> list[int]:
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    roots = np.arange(len(hashes))
    while not np.array_equal(
        roots, new_roots := np.where(adjacency, roots, len(hashes)).min(axis=1)
    ):
        roots = new_roots
    return roots.tolist()


def generate_clustered_hashes(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    bit_positions = rng.integers(0, 64, (3, count), np.uint64) % rng.choice(
        [8, 64], count
    ).astype(np.uint64)
    flip_masks = np.bitwise_or.reduce(1 << bit_positions)
    return np.unique(
        rng.choice(rng.integers(0, 2**64, 4, np.uint64), count) ^ flip_masks
    )


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_self_join_finds_each_pair_within_hamming_distance_once(budget):
    hashes = generate_clustered_hashes(2500)
    batches = BinaryTries(hashes, np.zeros(len(hashes))).self_join(budget)
    pairs = [pair for batch in batches for pair in np.sort(batch, axis=0).T.tolist()]
    assert (
        sorted(pairs)
        == np.argwhere(
            np.triu(np.bitwise_count(hashes[:, None] ^ hashes) <= budget, 1)
        ).tolist()
    )
    assert find_component_roots(
        hashes, np.zeros(len(hashes)), budget
    ).tolist() == reference_cluster_roots(hashes, budget)


def test_tries_isolate_groups_and_compare_most_significant_bit():
    hashes = np.array([0, 2**63, 0, 1, 2**64 - 1], np.uint64)
    assert find_component_roots(hashes, np.array([7, 7, 8, 8, 8]), 1).tolist() == [
        0,
        0,
        2,
        2,
        4,
    ]


@pytest.fixture(scope="module")
def drifting_texts():
    """Generate chains of single-word edits whose first and last texts are connected only transitively."""
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(4):
        words = generate_text(rng, 1500).split()
        for _ in range(45):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    texts += [
        texts[20].upper(),
        *[generate_text(rng, 50) for _ in range(20)],
        *[texts[-1]] * 60,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("max_leaves", [16, 1000])
def test_groups_match_brute_force_regardless_of_trie_partitioning(
    spark, as_if_large, drifting_texts, max_leaves
):
    rows = collect_by_doc_id(
        find_near_duplicate_groups(
            documents(spark, enumerate(drifting_texts)), max_leaves=max_leaves
        )
    )
    fingerprints = np.array(list(map(plain_fingerprint, drifting_texts)), np.uint64)
    assert [
        rows[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(fingerprints))
    ] == fingerprints.tolist()
    assert [
        rows[doc_id]["component_id"] for doc_id in range(len(fingerprints))
    ] == reference_cluster_roots(fingerprints, 3)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(random.Random(seed), 40) for seed in range(3))
    rows = [
        (5, a),
        (3, a.upper()),
        (3, a.upper()),
        (None, a),
        (None, b),
        (3, c),
        (8, None),
        (9, ""),
    ]
    deduplicated_rows = collect_records(
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text")
    )
    assert len(deduplicated_rows) == 4
    assert {tuple(row.values()) for row in deduplicated_rows} == {
        (3, a.upper()),
        (None, b),
        (3, c),
        (8, None),
    }
