"""Canonical, length-limited Huffman coding of token ids in independently decodable blocks."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

from fleetgauge.llm.arrays import changes, lengths_to_offsets, concat_ranges
from fleetgauge.llm.hashing import read_unaligned_integers

# A code can start up to 7 bits into a byte and must still fit in a 32-bit window.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. When counts are tied, the smaller id gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if max_bits > MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be given codes of {max_bits} bits; the limit is {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[:-1:2]] + weights[order[1::2]]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalHuffmanCode:
    """Canonical Huffman code defined by per-id code ``lengths``. Codes are assigned in order of length, then id.

    Each document starts on a byte boundary and is packed most significant bit first. A new block starts
    every ``block_tokens`` ids, and its bit offset is stored as a checkpoint.
    """

    lengths: np.ndarray
    block_tokens: int

    @functools.cached_property
    def _bits(self) -> int:
        return int(self.lengths.max())

    @functools.cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each window of ``_bits`` bits to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths).astype(np.uint32)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return np.repeat(
            used_ids, 1 << (self._bits - self.lengths[used_ids].astype(np.int64))
        )

    @functools.cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a uint64."""
        windows = np.flatnonzero(changes(self._table))
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[windows]] = windows.astype(np.uint64) << (64 - self._bits)
        return codes

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
        """Encode each document's token ids into bytes and checkpoints. The input and both outputs are ragged arrays."""
        ids = ids.astype(np.intp)
        bit_offsets = lengths_to_offsets(self.lengths.take(ids).astype(np.int64))
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        positions = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[offsets])[:-1], np.diff(offsets)
        )

        # A code may span two consecutive 32-bit words.
        shifted = self._codes.take(ids) >> (positions & 31).view(np.uint64)
        word_starts = np.flatnonzero(changes(positions >> 5))
        word_pairs = np.bitwise_or.reduceat(shifted, word_starts)
        word_indices = positions[word_starts] >> 5
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices] = word_pairs >> 32
        words[word_indices + 1] |= word_pairs.astype(np.uint32)

        block_counts, block_starts = self._blocks(np.diff(offsets))
        document_starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[document_starts + block_starts] - bit_offsets[document_starts]
        )
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return (data, byte_offsets), (checkpoints, lengths_to_offsets(block_counts))

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of :meth:`encode` into token ids, given the per-document token ``counts``."""
        block_counts, block_starts = self._blocks(counts)
        sizes = np.minimum(
            np.repeat(counts, block_counts) - block_starts, self.block_tokens
        )
        return self.decode_blocks(
            data, np.repeat(8 * offsets[:-1], block_counts) + checkpoints, sizes
        )

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks into token ids, vectorized across blocks with one table lookup per id."""
        windows = read_unaligned_integers(data, ">u4").astype(np.uint32)
        ids = np.empty((sizes.max(initial=0), len(sizes)), np.uint32)
        positions = bit_offsets.copy()
        for step_ids in ids:
            window = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self._table.take(window >> (32 - self._bits), mode="clip", out=step_ids)
            positions += self.lengths.take(step_ids)
        return ids.T[np.arange(len(ids)) < sizes[:, None]]

    def _blocks(self, token_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's block count and each block's token offset within its document."""
        block_counts = -(-token_counts // self.block_tokens)
        return (
            block_counts,
            concat_ranges(np.zeros_like(block_counts), block_counts)
            * self.block_tokens,
        )
