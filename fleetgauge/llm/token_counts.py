"""Count tokens under a unigram tokenizer (Kudo, 2018) without materializing them.

The best segmentation of a word extends the best segmentation of one of its prefixes. Each task therefore
builds a trie of its distinct pre-tokens, computes the Viterbi forward score once per node, and reads
each pre-token's token count from its terminal node. No shuffle is required.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from fleetgauge.llm.documents import annotate_texts
from fleetgauge.llm.texts import (
    MemoizedStringFunction,
    to_code_points,
    find_words,
    normalize_whitespace,
)

# The prefix that SentencePiece uses to mark the start of a word.
WORD_BOUNDARY_MARKER = "▁"
_CHARACTER_BITS = 21
_UNKNOWN_PENALTY = 10.0
# Costs are quantized to multiples of this so that sums are exact and ties compare equal.
_COST_UNIT = 2.0**-20
_SLICE_BYTES = 1 << 22


class Trie(NamedTuple):
    """A trie with nodes numbered in level order from the root, 0. ``terminals`` holds each string's last node."""

    parents: np.ndarray
    characters: np.ndarray
    level_starts: np.ndarray
    terminals: np.ndarray


def read_pieces(path: str) -> dict[str, float]:
    """Read the natural log probability of each piece from a SentencePiece model.

    BPE models store ranks instead of probabilities, so their probabilities are derived from Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add ``n_words``, and the ``n_tokens`` and ``log_probability`` of the whole text's most probable segmentation.

    A pre-token is ``WORD_BOUNDARY_MARKER`` followed by a word delimited by ASCII whitespace. Out-of-vocabulary
    characters fall back to one token per UTF-8 byte, and ties in probability are broken by fewest tokens.
    Null and empty texts have no tokens, and duplicate rows each get a result.
    """
    cached_segmenter = MemoizedStringFunction(Segmenter(pieces))

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = normalize_whitespace(find_words(texts))
        results, indices = cached_segmenter(
            to_binary_array(words.data, np.append(0, words.ends), pa.string())
        )
        return np.diff(words.offsets), *(
            row_sums(field.to_numpy()[indices], words.offsets)
            for field in results.flatten()
        )

    return annotate_texts(
        docs,
        count_batch,
        "n_words long, n_tokens long, log_probability double",
        _SLICE_BYTES,
    )


def build_trie(strings: pa.Array) -> Trie:
    """Build a trie by sorting the strings and merging the common prefixes of adjacent ones. Strings must be non-empty."""
    order = pc.sort_indices(strings).to_numpy()
    code_points, offsets = to_code_points(strings.take(order))
    positions = np.arange(len(code_points))
    string_indices = offsets_to_row_indices(offsets)
    depths = positions - offsets[string_indices]
    previous_lengths = np.diff(offsets, prepend=0)[string_indices]
    mismatch_counts = lengths_to_offsets(
        (depths >= previous_lengths)
        | (code_points != code_points[positions - previous_lengths])
    )
    is_new = mismatch_counts[1:] > mismatch_counts[offsets[string_indices]]

    depth_order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    nodes = np.empty(len(code_points), np.intp)
    terminals = np.empty(len(strings), np.intp)
    nodes[depth_order] = is_new[depth_order].cumsum()
    terminals[order] = nodes[offsets[1:] - 1]
    new_positions = depth_order[is_new[depth_order]]
    parents = np.where(depths[new_positions] > 0, nodes[new_positions - 1], 0)
    return Trie(
        np.append(0, parents),
        np.append(0, code_points[new_positions]),
        1 + lengths_to_offsets(np.bincount(depths[new_positions])),
        terminals,
    )


class Segmenter:
    """Computes ``tokens`` and ``log_probability`` for pre-tokens that use a space as the word boundary marker."""

    def __init__(self, pieces: Mapping[str, float]):
        # Build a trie of the reversed pieces. A transition's target state is its position in the index plus one.
        transitions, costs = {}, {}
        for piece, log_probability in pieces.items():
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state << _CHARACTER_BITS | ord(character), len(transitions) + 1
                )
            costs[state] = round(-log_probability / _COST_UNIT) * _COST_UNIT
        self._moves = pd.Index(list(transitions), np.int64)
        self._costs = np.full(len(transitions) + 1, np.inf)
        self._costs[list(costs)] = list(costs.values())
        self._unknown_cost = max(costs.values(), default=0) + _UNKNOWN_PENALTY
        bigrams = {
            ord(a) << _CHARACTER_BITS | ord(b)
            for piece in pieces
            for a, b in itertools.pairwise(piece)
        }
        self._joined_pairs = pd.Index(sorted(bigrams), np.int64)

    def __call__(self, pre_tokens: pa.Array) -> pa.Array:
        marked = pc.replace_substring(pre_tokens, " ", WORD_BOUNDARY_MARKER)
        code_points, offsets = to_code_points(marked)
        # A character bigram that occurs in no piece is always a token boundary. Splitting there keeps the trie shallow.
        is_split = np.zeros(len(code_points) + 1, bool)
        is_split[1:-1] = (
            self._joined_pairs.get_indexer(
                code_points[:-1].astype(np.int64) << _CHARACTER_BITS | code_points[1:]
            )
            < 0
        )
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        trie = build_trie(
            to_binary_array(
                from_binary_array(marked)[0],
                lengths_to_offsets(_utf8_byte_lengths(code_points))[split_points],
                pa.string(),
            )
        )
        totals = row_sums(
            self._forward(trie)[trie.terminals], np.searchsorted(split_points, offsets)
        )
        return pa.StructArray.from_arrays(
            [totals.imag.astype(np.int64), -totals.real], ["tokens", "log_probability"]
        )

    def _forward(self, trie: Trie) -> np.ndarray:
        """Return each node's minimum (cost, token count) as a complex number, which NumPy compares lexicographically."""
        nodes, ancestors, weights = self._last_pieces(trie)
        order = np.argsort(nodes, kind="stable")
        ancestors = ancestors[order]
        weights = weights[order]
        edge_offsets = lengths_to_offsets(np.bincount(nodes, minlength=1))
        best_scores = np.zeros(len(trie.parents), complex)
        for start, end in itertools.pairwise(trie.level_starts.tolist()):
            edges = slice(edge_offsets[start], edge_offsets[end])
            best_scores[start:end] = np.minimum.reduceat(
                best_scores[ancestors[edges]] + weights[edges],
                edge_offsets[start:end] - edges.start,
            )
        return best_scores

    def _last_pieces(self, trie: Trie) -> tuple[np.ndarray, ...]:
        """Return an edge (node, ancestor before the piece, weight) for each piece that ends a node's prefix."""
        nodes = np.arange(1, len(trie.parents))
        states = self._moves.get_indexer(trie.characters[nodes]) + 1
        ancestors = trie.parents[nodes]
        byte_fallback = self._unknown_cost + 1j * _utf8_byte_lengths(
            trie.characters[nodes]
        )
        edges = [
            (
                nodes,
                ancestors,
                np.where(
                    self._costs[states] < np.inf,
                    self._costs[states] + 1j,
                    byte_fallback,
                ),
            )
        ]
        while len(active := np.flatnonzero((states > 0) & (ancestors > 0))):
            nodes = nodes[active]
            ancestors = ancestors[active]
            states = (
                self._moves.get_indexer(
                    states[active] << _CHARACTER_BITS | trie.characters[ancestors]
                )
                + 1
            )
            ancestors = trie.parents[ancestors]
            matched = np.flatnonzero(self._costs[states] < np.inf)
            edges.append(
                (nodes[matched], ancestors[matched], self._costs[states[matched]] + 1j)
            )
        return tuple(map(np.concatenate, zip(*edges)))


def _utf8_byte_lengths(code_points: np.ndarray) -> np.ndarray:
    return (
        1
        + (code_points >= 0x80).astype(np.int64)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )
