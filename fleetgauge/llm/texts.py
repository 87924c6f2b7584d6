"""Split Arrow string arrays into words and characters without creating a Python object per element."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import from_binary_array, lengths_to_offsets, find_true_runs


class Words(NamedTuple):
    """Words stored as byte ranges of ``data``. ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def padded(texts: pa.Array, padding: str = " ") -> pa.Array:
    return pc.binary_join_element_wise(padding, texts, padding, "")


def find_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, returning words as UTF-8 byte ranges of the :func:`padded` texts."""
    data, offsets = from_binary_array(padded(texts))
    starts, ends = find_true_runs(~is_space(data))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def normalize_whitespace(words: Words) -> Words:
    """Prefix each word with a single space and remove all other whitespace."""
    data = words.data.copy()
    keep_mask = ~is_space(words.data)
    data[words.starts - 1], keep_mask[words.starts - 1] = 0x20, True
    bounds = lengths_to_offsets(words.ends - words.starts + 1)
    return Words(data[keep_mask], bounds[:-1] + 1, bounds[1:], words.offsets)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and each text's offsets."""
    code_points = np.frombuffer(
        str(from_binary_array(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def fold_characters(
    texts: pa.Array, predicate: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`to_code_points` of the padded, lowercased texts, with 0 where the NumPy ``predicate`` is false."""
    code_points, offsets = to_code_points(padded(texts))
    lookup = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    lookup[~predicate(lookup.view("U1"))] = 0
    lowercased = pc.utf8_lower(pa.array([lookup.tobytes().decode("utf-32-le")]))
    return to_code_points(lowercased)[0].take(code_points), offsets


class MemoizedStringFunction:
    """Evaluates an expensive vectorized function once per distinct string, using a size-bounded cache."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 1 << 23
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.string())
        self._results = []

    def __call__(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached results and each input string's index into them."""
        if self._strings.nbytes > self._max_bytes:
            self._strings, self._results = self._strings[:0], []
        n_cached = len(self._strings)
        # Dictionary encoding assigns indices in order of first appearance, so cached strings keep their indices.
        encoded = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        self._strings = encoded.dictionary
        self._results = [
            pa.concat_arrays([*self._results, self._compute(self._strings[n_cached:])])
        ]
        return self._results[0], encoded.indices.to_numpy()[n_cached:]
