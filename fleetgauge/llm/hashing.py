"""Vectorized hashing of array ranges."""

from __future__ import annotations

import numpy as np
import xxhash

# Matches the seed of Spark's built-in xxhash64.
SEED = 42
# The five XXH64 primes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def avalanche(keys: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, a bijective mix of uint64 keys in which each input bit affects every output bit."""
    keys = keys ^ (keys >> 33)
    keys *= _P2
    keys ^= keys >> 29
    keys *= _P3
    keys ^= keys >> 32
    return keys


def read_unaligned_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer at every byte offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.append(data, np.zeros(np.dtype(dtype).itemsize, np.uint8))
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 of each byte range. Short ranges, the common case in text, use a vectorized path."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    lanes = read_unaligned_integers(data, "<u8")
    hashes = lengths.astype(np.uint64) + (SEED + _P5)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[rows] + offset] * _P2, 31) * _P1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _P1 + _P4
    rows = np.flatnonzero(lengths & 4 > 0)
    lane = (lanes[ends[rows] - (lengths[rows] & 7)] & 0xFFFFFFFF) * _P1
    hashes[rows] = _rotate_left(hashes[rows] ^ lane, 23) * _P2 + _P3
    for remaining_bytes in (3, 2, 1):
        rows = np.flatnonzero(lengths & 3 >= remaining_bytes)
        hashes[rows] = (
            _rotate_left(
                hashes[rows] ^ (data[ends[rows] - remaining_bytes] * np.uint64(_P5)), 11
            )
            * _P1
        )
    hashes = avalanche(hashes)

    rows = np.flatnonzero(lengths == _STRIPE_BYTES)
    content = data.tobytes()
    bounds = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = np.array(
        [xxhash.xxh64_intdigest(content[start:end], SEED) for start, end in bounds],
        np.uint64,
    )
    return hashes


class RangeHasher:
    """Polynomial rolling hash over unsigned integers, with constant cost per range regardless of length or overlap."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(self._powers) <= len(values):
            capacity = len(values) * 9 // 8 + 1
            self._powers = np.full(capacity, _P5, np.uint64).cumprod()
            self._inverses = np.full(
                capacity, pow(_P5, -1, 1 << 64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return avalanche(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
        )


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
