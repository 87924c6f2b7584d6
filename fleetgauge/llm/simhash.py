"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a self-join of binary tries.

Fingerprints are deduplicated first, so exact copies share one leaf. The trie is then partitioned into
subtries that fit in a task: two matching fingerprints agree in at least one of ``max_distance + 1``
bit blocks, so using each block as the prefix in turn puts every match within a subtrie. Oversized
subtries are split again on their remaining bits. Each task self-joins its subtries and emits only a
spanning forest of the matches, so a dense group never expands into all its pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import lengths_to_offsets, concat_ranges
from fleetgauge.llm.documents import IDENTITY_COLUMNS, annotate_texts, with_identity
from fleetgauge.llm.hamming_trie import find_component_roots
from fleetgauge.llm.hashing import xxh64
from fleetgauge.llm.texts import find_words, normalize_whitespace
from fleetgauge.operators.components import connected_components
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.workspace import compact_partitions, materialize_step

MAX_TRIE_LEAVES = 1 << 16
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101
_BYTE_COUNTER_LIMIT = 255


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` (long), with each bit set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text is
    a single shingle, and a text without words has fingerprint zero.
    """
    return annotate_texts(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_leaves: int = MAX_TRIE_LEAVES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``, so all empty and null texts form one
    group. Duplicate rows each get a result, and ``component_id`` is null only if every id in the group is null.
    ``max_leaves`` limits the subtrie size and does not affect the result.
    """
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    n_docs = fingerprints_df.count()
    members_df = _find_components(fingerprints_df, n_docs, max_distance, max_leaves)
    min_ids_df = _compact_and_materialize(
        members_df.groupBy("root").agg(F.min("least_id").alias("component_id")), n_docs
    )
    labels_df = _compact_and_materialize(
        skew_aware_join(members_df, min_ids_df, ["root"]).select(
            "fingerprint", "component_id"
        ),
        n_docs,
    )
    return skew_aware_join(
        fingerprints_df, labels_df, ["fingerprint"], traffic=members_df
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_leaves: int = MAX_TRIE_LEAVES,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, choosing the minimum id (nulls last)."""
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    members_df = _find_components(
        fingerprints_df, fingerprints_df.count(), max_distance, max_leaves
    )
    representatives_df = (
        members_df.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    keyed_df = with_identity(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    ).select(*IDENTITY_COLUMNS, "row")
    return (
        keyed_df.join(representatives_df, IDENTITY_COLUMNS, "left_semi")
        .dropDuplicates(IDENTITY_COLUMNS)
        .select("row.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = normalize_whitespace(find_words(pc.ascii_lower(texts)))
    widths = np.diff(words.offsets).clip(1, shingle_words)
    n_shingles = np.diff(words.offsets) - widths + 1
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    hashes = xxh64(
        words.data,
        words.starts[shingle_starts],
        words.ends[shingle_starts + np.repeat(widths - 1, n_shingles)],
    )
    majority_bits = (
        2 * _count_bits(hashes, lengths_to_offsets(n_shingles)) > n_shingles[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _count_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set per row of a ragged array. Each addition updates eight byte counters."""
    chunk_bounds = np.union1d(offsets, np.arange(0, len(hashes), _BYTE_COUNTER_LIMIT))
    counts = np.zeros((len(chunk_bounds), 8, 8), np.int64)
    for bit in range(8):
        counters = np.add.reduceat(
            (hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, chunk_bounds[:-1]
        )
        counts[1:, :, bit] = counters.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(
        counts.reshape(-1, 64).cumsum(axis=0)[np.searchsorted(chunk_bounds, offsets)],
        axis=0,
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints_df = add_fingerprints(
        with_identity(docs.select("doc_id", "text")), shingle_words
    )
    return materialize_step(fingerprints_df.drop("text"))


def _compact_and_materialize(df: DataFrame, n_docs: int) -> DataFrame:
    return materialize_step(compact_partitions(df, n_docs))


def _find_components(
    fingerprints_df: DataFrame, n_docs: int, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return the ``count``, ``least_id``, ``first`` identity and component ``root`` of each distinct fingerprint."""
    leaves_df = fingerprints_df.groupBy("fingerprint").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("least_id"),
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("first"),
    )
    leaves_df = _compact_and_materialize(leaves_df, n_docs)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtries, fingerprints in _rebatch_by_subtrie(batches):
            fingerprints = fingerprints[
                np.lexsort((fingerprints.view(np.uint64), subtries))
            ]
            roots = fingerprints[
                find_component_roots(
                    fingerprints.view(np.uint64), subtries, max_distance
                )
            ]
            yield pa.record_batch({"node": fingerprints, "root": roots}).filter(
                fingerprints != roots
            )

    subtries_df = functools.reduce(
        DataFrame.union,
        _partition_into_subtries(leaves_df, max_distance + 1, max_leaves),
    )
    edges_df = (
        subtries_df.repartition("subtrie")
        .sortWithinPartitions("subtrie")
        .mapInArrow(find_edges, "node long, root long")
    )
    roots_df = connected_components(edges_df, n_docs).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = leaves_df.join(roots_df, "fingerprint", "left")
    return _compact_and_materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint")), n_docs
    )


def _partition_into_subtries(
    leaves_df: DataFrame, n_blocks: int, max_leaves: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``subtrie`` and ``fingerprint`` per splitting round. ``top`` is a subtrie's prefix mask."""
    # Any larger subtrie has at least one free bit per block, which guarantees that splitting terminates.
    max_leaves = max(max_leaves, 1 << n_blocks)
    df, masks = leaves_df.select("fingerprint", F.lit(0).cast("long").alias("top")), [0]
    while masks:
        extended_masks = F.create_map(
            *(
                F.lit(value)
                for mask in masks
                for value in (mask, _extend_prefix_masks(mask, n_blocks))
            )
        )
        df = df.select(
            "fingerprint",
            F.explode(
                extended_masks.cast("map<long, array<long>>")[F.col("top")]
            ).alias("top"),
        )
        df = df.withColumn(
            "subtrie", F.xxhash64("top", F.col("fingerprint").bitwiseAND(F.col("top")))
        )
        oversized_df = materialize_step(
            df.groupBy("subtrie", "top").count().filter(F.col("count") > max_leaves)
        )
        masks = oversized_df.agg(F.collect_set("top")).first()[0]
        if masks:
            df = materialize_step(
                skew_aware_join(
                    df, oversized_df, ["subtrie", "top"], traffic=oversized_df
                )
            )
            yield df.filter(F.col("count").isNull()).select("subtrie", "fingerprint")
            df = df.filter(F.col("count").isNotNull())
    yield df.select("subtrie", "fingerprint")


def _extend_prefix_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the free bits into ``n_blocks`` blocks and return ``mask`` extended by each, as signed integers."""
    bits = [-(1 << 63), *(1 << position for position in reversed(range(63)))]
    free_bits = [bit for bit in bits if not mask & bit]
    return [mask | sum(free_bits[block::n_blocks]) for block in range(n_blocks)]


def _rebatch_by_subtrie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch input sorted by subtrie so that no subtrie is split across batches."""
    subtries = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        subtries = np.append(subtries, batch["subtrie"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_start = np.searchsorted(subtries, subtries[-1])
        yield subtries[:last_start], fingerprints[:last_start]
        subtries = subtries[last_start:]
        fingerprints = fingerprints[last_start:]
    yield subtries, fingerprints
