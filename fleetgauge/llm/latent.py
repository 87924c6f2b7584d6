"""Latent semantic analysis (LSA) of passages using a randomised SVD of their TF-IDF matrix.

The matrix ``A`` has one L2-normalized row per passage and one column per hashed term. It is never
materialized: each task adds its passages' contribution to the sketch ``A' A G`` for a Gaussian ``G``. This
single pass determines the randomised SVD of ``A`` (Halko, Martinsson and Tropp, 2011; Tropp et al., 2017),
and the amount of data collected or broadcast depends only on the rank.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import (
    changes,
    order_by_length_desc,
    concat_ranges,
    ranks_in_runs,
    find_true_runs,
)
from fleetgauge.llm.documents import sum_over_texts
from fleetgauge.llm.hashing import RangeHasher
from fleetgauge.llm.texts import fold_characters

PASSAGE_WORDS = 32
_TERM_BITS = 15
# Extra zero-weight term used to pad short passages.
PADDING_TERM = 1 << _TERM_BITS
_OVERSAMPLING = 8
_SKETCH_SLICE_BYTES = 1 << 20
_ROWS_PER_SUBTOTAL = 32


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts, stored as a ragged array."""

    hashes: np.ndarray
    offsets: np.ndarray


class Passages(NamedTuple):
    """One row of ``terms`` per passage, with the index of its source text and its word offset in that text."""

    terms: np.ndarray
    texts: np.ndarray
    starts: np.ndarray


def hash_words(texts: pa.Array, hasher: RangeHasher) -> HashedWords:
    """Hash each word (a run of letters and digits), ignoring case, punctuation and whitespace."""
    code_points, offsets = fold_characters(texts, np.strings.isalnum)
    starts, ends = find_true_runs(code_points != 0)
    return HashedWords(
        hasher(code_points, starts, ends), np.searchsorted(starts, offsets)
    )


def split_passages(words: HashedWords, width: int = PASSAGE_WORDS) -> Passages:
    """Split each text into non-overlapping passages of ``width`` words, deduplicating terms within each passage."""
    lengths = np.diff(words.offsets)
    counts = -(-lengths // width)
    terms = np.full(counts.sum() * width, PADDING_TERM, np.uint32)
    terms[concat_ranges((counts.cumsum() - counts) * width, lengths)] = (
        words.hashes >> (64 - _TERM_BITS)
    )
    terms = np.sort(terms.reshape(-1, width), axis=1).astype(np.uint16)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = PADDING_TERM
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return Passages(terms, text_indices, ranks_in_runs(text_indices) * width)


def fit_term_vectors(
    docs: DataFrame, query_words: HashedWords, rank: int, seed: int = 0
) -> np.ndarray:
    """Return one vector per term: its row in the top ``rank`` right singular vectors, scaled by its IDF.

    Passages from ``query_words`` are included with the same total weight as all passages in ``docs``.
    Otherwise, a small query set would have a negligible effect on the latent space of a large corpus.
    """
    query_terms = split_passages(query_words).terms
    idf, n_passages = _inverse_document_frequencies(docs, query_terms)
    gaussian = np.random.default_rng(seed).standard_normal(
        (PADDING_TERM + 1, rank + _OVERSAMPLING), np.float32
    )
    projection_bc = docs.sparkSession.sparkContext.broadcast(idf[:, None] * gaussian)
    hasher = RangeHasher()

    def accumulate(total: np.ndarray, texts: pa.Array) -> None:
        _add_to_sketch(
            total,
            split_passages(hash_words(texts, hasher)).terms,
            idf,
            projection_bc.value,
        )

    sketch = np.zeros_like(gaussian)
    _add_to_sketch(sketch, query_terms, idf, idf[:, None] * gaussian)
    sketch /= max(1, len(query_terms))
    sketch += sum_over_texts(
        docs, accumulate, gaussian.shape, np.float32, _SKETCH_SLICE_BYTES
    ) / max(1, n_passages)
    projection_bc.destroy()
    sketch *= idf[:, None]
    return idf[:, None] * right_singular_vectors(sketch, gaussian, rank)


def right_singular_vectors(
    sketch: np.ndarray, gaussian: np.ndarray, rank: int
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of ``Q' A``, given ``sketch = A' A G``.

    ``Q`` is an orthonormal basis of ``A G``.
    """
    projected = sketch @ _whitening_matrix(gaussian.T @ sketch)
    return projected @ _whitening_matrix(projected.T @ projected)[:, :rank]


def embed_windows(
    words: HashedWords, term_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embed sliding windows with 50% overlap, returning their unit vectors, text indices and word offsets."""
    half_windows = split_passages(words, PASSAGE_WORDS // 2)
    vectors = _sum_rows(term_vectors, half_windows.terms)
    has_next = np.roll(half_windows.starts > 0, -1)
    window_indices = np.flatnonzero(has_next | (half_windows.starts == 0))
    vectors = (
        vectors[window_indices] + vectors[window_indices + has_next[window_indices]]
    )
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors /= np.where(norms > 0, norms, 1)[:, None]
    return (
        vectors,
        half_windows.texts[window_indices],
        half_windows.starts[window_indices],
    )


def _inverse_document_frequencies(
    docs: DataFrame, query_terms: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each term's IDF over both corpus and query passages, and the number of corpus passages."""
    hasher = RangeHasher()

    def accumulate(total: np.ndarray, texts: pa.Array) -> None:
        total += _passage_frequencies(split_passages(hash_words(texts, hasher)).terms)

    corpus_frequencies = sum_over_texts(docs, accumulate, (PADDING_TERM + 1,))
    frequencies = corpus_frequencies + _passage_frequencies(query_terms)
    idf = np.log((2 + frequencies[PADDING_TERM]) / (1 + frequencies)).astype(np.float32)
    idf[PADDING_TERM] = 0
    return idf, int(corpus_frequencies[PADDING_TERM])


def _passage_frequencies(terms: np.ndarray) -> np.ndarray:
    """Count the passages containing each term. The ``PADDING_TERM`` entry holds the total passage count."""
    frequencies = np.bincount(terms.ravel(), minlength=PADDING_TERM + 1)
    frequencies[PADDING_TERM] = len(terms)
    return frequencies


def _add_to_sketch(
    sketch: np.ndarray, terms: np.ndarray, idf: np.ndarray, projection: np.ndarray
) -> None:
    """Add these passages' contribution to ``A' A G``, before IDF row scaling. ``projection`` is IDF-scaled ``G``."""
    order = np.argsort(terms.ravel(), kind="stable")[
        : np.count_nonzero(terms != PADDING_TERM)
    ]
    products = _sum_rows(projection, terms) / np.square(idf).take(terms).sum(
        axis=1, keepdims=True
    )
    _scatter_add_rows(sketch, terms.ravel()[order], products, order // terms.shape[1])


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in chunks that fit in the CPU cache."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROWS_PER_SUBTOTAL):
        chunk = slice(start, start + _ROWS_PER_SUBTOTAL)
        np.add.reduce(table.take(indices[chunk].T, axis=0), out=sums[chunk])
    return sums


def _scatter_add_rows(
    total: np.ndarray, targets: np.ndarray, table: np.ndarray, sources: np.ndarray
) -> None:
    """Compute ``np.add.at(total, targets, table[sources])`` much faster using partial sums. Requires sorted targets."""
    while len(targets):
        starts = np.flatnonzero(ranks_in_runs(targets) % _ROWS_PER_SUBTOTAL == 0)
        order, active_counts = order_by_length_desc(
            np.diff(starts, append=len(targets))
        )
        ordered_starts = starts[order]
        partial_sums = table.take(sources[ordered_starts], axis=0)
        for step, count in enumerate(active_counts[1:], start=1):
            partial_sums[:count] += table.take(
                sources[ordered_starts[:count] + step], axis=0
            )
        targets = targets[starts]
        inverse_order = np.argsort(order)
        is_first = changes(targets)
        total[targets[is_first]] += partial_sums.take(inverse_order[is_first], axis=0)
        targets = targets[~is_first]
        table = partial_sums
        sources = inverse_order[~is_first]


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return ``W`` such that ``X W`` is orthonormal, given ``gram = X' X``.

    Columns are ordered by descending eigenvalue, and those with near-zero eigenvalues are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    component_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[
        ::-1
    ]
    return (
        eigenvectors[:, component_indices] / np.sqrt(eigenvalues[component_indices])
    ).astype(gram.dtype)
