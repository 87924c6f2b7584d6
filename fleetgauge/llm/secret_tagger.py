"""CRF tagger that detects secrets from token shape, neighbouring tokens and document type.

A token is an alphanumeric run or any other single non-whitespace character, so a key such as ``ab-12/Cd==``
spans several tokens. Each line is tagged as a separate sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import from_binary_array, row_sums
from fleetgauge.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, fit_crf
from fleetgauge.llm.hashing import read_unaligned_integers
from fleetgauge.llm.texts import is_space, padded

# Pad each text with newlines so that context features do not leak across texts.
_PADDING = "\n" * 4
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _NOT_ASCII, _JOINER, _CODE_SYMBOL = (
    1 << bit for bit in range(7)
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_NUM_CLASSES = 32
_LENGTH_BIN_EDGES = (2, 4, 7, 10, 13, 16, 20, 28, 44)
_SWITCH_RATE_BIN_EDGES = (0.01, 0.2, 0.4)
_FRACTION_BIN_EDGES = (0.005, 0.03, 0.1, 0.2)
_ENDING_BYTES = 5
_BEGINNING_BYTES = 3
_LONG_BYTES = 16
_MIN_WORD_COUNT = 8


class Example(NamedTuple):
    """A text labelled with the ``[start, end)`` span of each secret, in code points."""

    text: str
    secrets: Sequence[tuple[int, int]]


class _Tokens:
    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = from_binary_array(padded(texts, _PADDING))
        classes = _build_byte_classes().take(self.data)
        alnum_classes = classes & _ALPHANUMERIC
        continues_token = np.append(
            False, (alnum_classes[1:] > 0) & (alnum_classes[:-1] > 0)
        )
        in_token = ~is_space(self.data) | (self.data == ord("\n"))
        self.starts = np.flatnonzero(in_token & ~continues_token)
        self.ends = np.flatnonzero(in_token & ~np.roll(continues_token, -1)) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.is_line_end = self.data[self.starts] == ord("\n")
        self._lengths = self.ends - self.starts
        self._classes = np.bitwise_or.reduceat(classes, self.starts)
        self._switches = np.add.reduceat(
            continues_token & (alnum_classes != np.roll(alnum_classes, 1)),
            self.starts,
            dtype=np.int32,
        )

        # Key words by their lowercased suffix (so "accessToken" matches "token") and long tokens by their prefix.
        byte_windows = read_unaligned_integers(self.data, "<i8")
        suffix_lengths = np.minimum(self._lengths, _ENDING_BYTES)
        self.words = (byte_windows[self.ends - suffix_lengths] | 0x2020202020) & (
            (1 << 8 * suffix_lengths) - 1
        )
        self.words[self.is_line_end] = 0
        is_long = self._lengths >= _LONG_BYTES
        self.words[is_long] = -(
            byte_windows[self.starts[is_long]] & ((1 << 8 * _BEGINNING_BYTES) - 1)
        )

    def features(self, vocabulary: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
        """Return the per-token values and the cardinality of each feature template."""
        word_ids = (
            pc.index_in(self.words, pa.array(vocabulary))
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        is_adjacent = self.starts == np.roll(self.ends, 1)
        shape = _shape_features(self._classes, self._lengths, self._switches)

        # A chunk approximates a single value: a run of adjacent tokens that could all be part of a key.
        in_chunk = self._classes & (_ALPHANUMERIC | _JOINER) > 0
        is_chunk_start = ~(is_adjacent & in_chunk & np.roll(in_chunk, 1))
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunk_ids = is_chunk_start.cumsum() - 1
        totals = (
            np.add.reduceat(values, chunk_starts)
            for values in (self._lengths, self._switches)
        )
        chunk_classes, chunk_length, chunk_switch_rate = _shape_features(
            np.bitwise_or.reduceat(self._classes, chunk_starts), *totals
        )
        chunk_shape, num_chunk_shapes = _cross_features(chunk_classes, chunk_length)
        length_switch_bin, num_length_switch_bins = _cross_features(
            chunk_length, chunk_switch_rate
        )

        doc_type, num_doc_types = _cross_features(
            *map(self._share, (self._classes & _CODE_SYMBOL > 0, self.words < 0))
        )
        templates = [
            (shape[0], [0]),
            (_cross_features(*shape), [-1, 0, 1]),
            ((word_ids.astype(np.intp), len(vocabulary) + 1), [-4, -3, -2, -1, 0, 1]),
            ((chunk_shape[chunk_ids], num_chunk_shapes), [0]),
            ((length_switch_bin[chunk_ids], num_length_switch_bins), [0]),
            (
                _cross_features(
                    *(
                        (np.roll(flags, shift), 2)
                        for flags in (is_adjacent, is_chunk_start)
                        for shift in (0, -1)
                    )
                ),
                [0],
            ),
            ((np.repeat(doc_type, np.diff(self.offsets)), num_doc_types), [0]),
        ]
        values = [
            np.roll(value, -offset) if offset else value
            for (value, _), window in templates
            for offset in window
        ]
        return values, [
            cardinality for (_, cardinality), window in templates for _ in window
        ]

    def _share(self, flags: np.ndarray) -> tuple[np.ndarray, int]:
        return _bucketize(
            row_sums(flags, self.offsets, np.int64) / np.diff(self.offsets),
            _FRACTION_BIN_EDGES,
        )


@dataclass(frozen=True)
class SecretTagger:
    vocabulary: np.ndarray
    crf: ChainCrf

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each detected secret, in code points within its text."""
        tokens = _Tokens(texts)
        tags = self.crf.decode(tokens.features(self.vocabulary)[0], tokens.is_line_end)
        starts = tokens.starts[
            (tags == BEGIN) | ((tags == INSIDE) & (np.roll(tags, 1) == OUTSIDE))
        ]
        ends = tokens.ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
        rows = np.searchsorted(tokens.byte_offsets, starts, side="right") - 1
        utf8_continuations = np.flatnonzero(tokens.data & 0xC0 == 0x80)
        byte_positions = np.stack(
            [tokens.byte_offsets[rows] + len(_PADDING), starts, ends]
        )
        text_starts, starts, ends = byte_positions - np.searchsorted(
            utf8_continuations, byte_positions
        )
        return rows, starts - text_starts, ends - text_starts


def train_tagger(examples: Sequence[Example]) -> SecretTagger:
    """Train the CRF on labelled examples. A token belongs to a secret if it starts inside the secret's span."""
    tokens = _Tokens(pa.array([example.text for example in examples], pa.string()))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for (text, secret_spans), text_start in zip(
        examples, tokens.byte_offsets + len(_PADDING)
    ):
        for span in secret_spans:
            start, end = np.searchsorted(
                tokens.starts,
                [text_start + len(text[:offset].encode()) for offset in span],
            )
            tags[start:end], tags[start : min(start + 1, end)] = INSIDE, BEGIN
    tags[tokens.is_line_end] = OUTSIDE
    words, counts = np.unique(tokens.words, return_counts=True)
    vocabulary = words[counts >= _MIN_WORD_COUNT]
    return SecretTagger(
        vocabulary, fit_crf(*tokens.features(vocabulary), tags, tokens.is_line_end)
    )


def _build_byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for characters, flags in (
        (b"abcdef", _LOWER),
        (b"ghijklmnopqrstuvwxyz", _LOWER | _NOT_HEX),
        (b"ABCDEF", _UPPER),
        (b"GHIJKLMNOPQRSTUVWXYZ", _UPPER | _NOT_HEX),
        (b"0123456789", _DIGIT),
        (b"+/_.-", _JOINER),
        (b'=:;{}"', _CODE_SYMBOL),
    ):
        classes[list(characters)] = flags
    classes[0x80:] = _LOWER | _NOT_HEX | _NOT_ASCII
    return classes


def _shape_features(
    classes: np.ndarray, lengths: np.ndarray, switches: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Return features for the character classes present, the length and the class switch rate."""
    class_feature = (classes % _NUM_CLASSES, _NUM_CLASSES)
    return [
        class_feature,
        _bucketize(lengths, _LENGTH_BIN_EDGES),
        _bucketize(switches / lengths, _SWITCH_RATE_BIN_EDGES),
    ]


def _bucketize(
    values: np.ndarray, bin_edges: Sequence[float]
) -> tuple[np.ndarray, int]:
    bin_indices = np.zeros(len(values), np.uint8)
    for edge in bin_edges:
        bin_indices += values >= edge
    return bin_indices, len(bin_edges) + 1


def _cross_features(*features: tuple[np.ndarray, int]) -> tuple[np.ndarray, int]:
    """Cross categorical features into a single feature and return its values and cardinality."""
    crossed, crossed_cardinality = np.uint16(0), 1
    for values, cardinality in features:
        crossed = crossed * cardinality + values
        crossed_cardinality = crossed_cardinality * cardinality
    return crossed.astype(np.intp), crossed_cardinality
