"""Compact encoding of 64-bit keys and their counts for shuffling to shards.

Each row holds a delta-encoded run of sorted keys: the first key and the gaps between consecutive keys. Deltas
and counts use only the byte width they need. This takes a fraction of the space and time of one row per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import to_binary_array, changes, from_binary_array
from fleetgauge.llm.bloom import get_shard_ids

PACKED_COUNTS_SCHEMA = (
    "table int, shard int, first long, size int, gaps binary, counts binary"
)
# Bits of headroom beyond what the mean delta needs. A delta that overflows the width starts a new row.
_SPARE_BITS = 3


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(changes(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def pack_counts(
    table_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Encode sorted unsigned keys and their signed counts as ``PACKED_COUNTS_SCHEMA`` rows."""
    deltas = np.diff(keys, prepend=keys[:1])
    shard_ids = get_shard_ids(keys, num_shards)
    delta_width = min(8, (64 - len(keys).bit_length() + _SPARE_BITS) // 8 + 1)
    run_starts = np.flatnonzero(changes(shard_ids) | (deltas >> 8 * delta_width > 0))
    offsets = np.append(run_starts, len(keys))
    counts = counts.astype(np.min_scalar_type(-1 - np.abs(counts).max(initial=0)))
    columns = {
        "table": np.full(len(run_starts), table_id, np.int32),
        "shard": shard_ids[run_starts],
        "first": keys[run_starts].view(np.int64),
        "size": np.diff(offsets).astype(np.int32),
        "gaps": to_binary_array(
            _low_bytes(deltas.astype("<u8", copy=False), delta_width)
            .copy()
            .view(np.uint8),
            offsets * delta_width,
        ),
        "counts": to_binary_array(counts, offsets * counts.itemsize),
    }
    return pa.record_batch(columns)


def unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and counts of one or more packed rows, in :func:`sort_by_width` row order."""
    widths = _get_byte_widths(rows)
    parts = [
        _unpack_fixed_width(rows.filter((widths == pair).all(axis=1)), *pair)
        for pair in np.unique(widths, axis=0)
    ]
    keys, counts = zip(*parts)
    return np.concatenate(keys), np.concatenate(counts, dtype=np.int64)


def sort_by_width(rows: pa.Table) -> pa.Table:
    return rows.take(np.lexsort(_get_byte_widths(rows).T[::-1]))


def _get_byte_widths(rows: pa.Table) -> np.ndarray:
    sizes = rows["size"].to_numpy()
    return np.column_stack(
        [
            pc.binary_length(rows[name]).to_numpy() // sizes
            for name in ("gaps", "counts")
        ]
    )


def _unpack_fixed_width(
    rows: pa.Table, delta_width: int, count_width: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(rows["gaps"])
    offsets = offsets // delta_width
    keys = np.zeros(offsets[-1], "<u8")
    _low_bytes(keys, delta_width)[:] = data.view(f"V{delta_width}")
    keys.cumsum(out=keys)
    keys += np.repeat(
        rows["first"].to_numpy().view(np.uint64) - keys[offsets[:-1]], np.diff(offsets)
    )
    return keys, from_binary_array(rows["counts"])[0].view(f"i{count_width}")


def _low_bytes(values: np.ndarray, width: int) -> np.ndarray:
    return np.ndarray(len(values), f"V{width}", values, strides=8)
