"""Broadcast a large array with one in-memory copy per executor instead of one per core."""

from __future__ import annotations

import functools
import mmap
from collections.abc import Iterable

import numpy as np
from pyspark.sql import SparkSession

# Marks the start of the array data. Its length keeps the data aligned after a large pickle's 11-byte header.
_ARRAY_START_MARKER = b"array begins:"


class SharedArray:
    """A read-only, one-dimensional broadcast array, concatenated incrementally from one or more ``chunks``.

    An executor stores a broadcast as a file, from which each Python worker would normally load its own copy.
    Here workers memory-map that file instead, and fall back to loading if there is none (e.g. with I/O encryption).
    """

    def __init__(self, spark: SparkSession, chunks: Iterable[np.ndarray]):
        buffer = bytearray(_ARRAY_START_MARKER)
        self._count = 0
        for chunk in chunks:
            buffer.extend(np.ascontiguousarray(chunk).view(np.uint8))
            self._dtype, self._count = chunk.dtype, self._count + len(chunk)
        self._broadcast = spark.sparkContext.broadcast(buffer)

    @functools.cached_property
    def values(self) -> np.ndarray:
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            buffer = self._broadcast.value
        values = np.frombuffer(
            buffer,
            self._dtype,
            self._count,
            buffer.find(_ARRAY_START_MARKER) + len(_ARRAY_START_MARKER),
        )
        return np.require(values, requirements="A")
