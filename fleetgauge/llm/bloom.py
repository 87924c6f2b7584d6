"""A log-frequency Bloom filter: approximate counts in a few bits per key (Talbot and Osborne, 2007).

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each level up
to that one. A lookup probes successive levels until the first miss. There are no false negatives, so a level is
never underestimated; a false positive adds a level. Keys are partitioned into shards, each sized for its own entries.
"""

from __future__ import annotations

import math

import numpy as np

from fleetgauge.llm.hashing import avalanche

# All bits of a probe are in one 64-bit word, so each probe costs a single memory access.
_BITS_PER_PROBE = 5
_BIT_PAIRS = np.array(
    [1 << a | 1 << b for a in range(64) for b in range(64)], np.uint64
)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign keys to shards by splitting the unsigned key space into equal ranges."""
    return ((keys >> 32) * num_shards >> 32).astype(np.int32)


def build_shard(
    keys: np.ndarray, counts: np.ndarray, base: float, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's bit array as 64-bit words, quantising counts to powers of ``base``."""
    levels = np.searchsorted(_level_thresholds(base), counts, side="right")
    words = np.zeros(levels.sum() * bits_per_entry // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_get_probe_masks(keys, level, len(words)))
    return words


def probe_levels(
    words: np.ndarray, offsets: np.ndarray, keys: np.ndarray, base: float
) -> np.ndarray:
    """Return each key's level, or 0 if not found. ``words`` and ``offsets`` store the shards as a ragged array."""
    max_level = len(_level_thresholds(base)) - 1
    shard_ids = get_shard_ids(keys, len(offsets) - 1)
    starts = offsets[shard_ids]
    sizes = np.diff(offsets).astype(np.uint64)[shard_ids]
    levels = np.zeros(len(keys), np.min_scalar_type(max_level))
    active = np.flatnonzero(sizes)
    for level in range(max_level):
        word_indices, masks = _get_probe_masks(keys[active], level, sizes[active])
        active = active[words.take(starts[active] + word_indices) & masks == masks]
        if not len(active):
            break
        levels[active] = level + 1
    return levels


def dequantize_levels(levels: np.ndarray, base: float) -> np.ndarray:
    """Estimate counts as the geometric midpoint of each level's range."""
    thresholds = _level_thresholds(base)
    return np.append(0, np.sqrt(thresholds[:-1] * (thresholds[1:] - 1))).take(levels)


def _level_thresholds(base: float) -> np.ndarray:
    return np.unique(np.ceil(float(base) ** np.arange(math.log(2**63, base) + 1)))


def _get_probe_masks(
    keys: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at the given level."""
    hashes = avalanche(keys + level)
    masks = 1 << (hashes & 63)
    for bit in range(1, _BITS_PER_PROBE, 2):
        masks |= _BIT_PAIRS.take(hashes.view(np.int64) >> 6 * bit & 4095)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks
