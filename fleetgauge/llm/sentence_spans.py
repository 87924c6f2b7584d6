"""Corpus-wide passage deduplication using sliding windows (spans) of sentences.

Each span of consecutive sentences is hashed by its words. A global join finds the document in which
each span first occurs, and its sentences are removed from all other occurrences. Where sentences are
so long that a passage may contain no complete span, fixed-length word runs are deduplicated the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    changes,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from fleetgauge.llm.documents import (
    IDENTITY_COLUMNS,
    add_computed_columns,
    annotate_texts,
    text_column,
    with_identity,
)
from fleetgauge.llm.hashing import RangeHasher, xxh64
from fleetgauge.llm.texts import Words, find_words
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.workspace import materialize_step

_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Span size thresholds: ``sentences`` consecutive sentences, extended as needed to reach ``min_words``.

    A few short sentences can repeat by chance. Long ones are unlikely to, so a span also ends as soon as it
    reaches ``enough_words``, which catches passages of one or two long sentences. A run of ``run_words``
    words that contains no span is treated as a span itself, even if it starts or ends mid-sentence.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20
    run_words: int = 50

    def reach(self, bounds: np.ndarray) -> np.ndarray:
        """Return the exclusive end of the span starting at each sentence, given sentence ``bounds`` as word offsets."""
        min_ends, max_ends = (
            np.searchsorted(bounds, bounds[:-1] + n_words)
            for n_words in (self.min_words, self.enough_words)
        )
        return np.minimum(
            np.maximum(np.arange(len(min_ends)) + self.sentences, min_ends), max_ends
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``n_sentences`` (before removal) and ``n_removed``.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` and an optional closing quote
    or bracket. Spans are compared by their words, ignoring whitespace. The first occurrence, ordered by ``doc_id``
    (nulls last) and then position, is kept; rows with the same ``doc_id`` are not deduplicated against each other.
    A sentence is removed with its trailing whitespace. Null texts stay null, and fully duplicated texts become blank.
    If a duplicate run covers part of a sentence, only those words are removed, and the sentence counts in ``n_removed``.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    keyed_df = with_identity(docs.select("doc_id", "text", other_columns))
    hasher = RangeHasher()
    spans_df = _find_duplicate_spans(
        keyed_df, lambda texts: _extract_sentence_spans(texts, rule, hasher)
    )
    # A run starts at every word, so limit the comparison to texts that share a minimizer.
    candidates_df = keyed_df.join(
        spans_df.filter("is_mark").select(*IDENTITY_COLUMNS).distinct(),
        IDENTITY_COLUMNS,
        "left_semi",
    )
    runs_df = _find_duplicate_spans(
        candidates_df, lambda texts: _extract_word_runs(texts, rule, hasher)
    )
    duplicates_df = spans_df.union(runs_df).filter(
        F.col("is_later") & ~F.col("is_mark")
    )
    cuts_df = duplicates_df.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set(F.col("first") * 2**32 + F.col("end")).alias("cuts")
    )

    schema = "kept string, n_sentences long, n_removed long"
    deduped_df = add_computed_columns(
        keyed_df.join(cuts_df, IDENTITY_COLUMNS, "left"),
        _remove_spans,
        schema,
        [text_column(), "cuts"],
    )
    deduped_text = F.when(F.col("text").isNotNull(), F.col("kept")).alias("text")
    count_columns = ["n_sentences", "n_removed"]
    input_columns = [name for name in docs.columns if name.lower() not in count_columns]
    output_columns = (
        deduped_text if name.lower() == "text" else F.col("others")[name].alias(name)
        for name in input_columns
    )
    return deduped_df.select(*output_columns, *count_columns)


def _find_duplicate_spans(
    df: DataFrame, extract_spans: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return spans duplicated across or within texts, with ``is_later`` flagging occurrences after the first."""
    schema = "spans array<struct<span: long, first: int, end: int, is_mark: boolean, repeats_own: boolean>>"
    spans_df = annotate_texts(df, lambda texts: [extract_spans(texts)], schema)
    spans_df = materialize_step(spans_df.select(*IDENTITY_COLUMNS, F.inline("spans")))

    # Each text contributes one row per span, and partial aggregation combines them before the shuffle.
    distinct_df = spans_df.filter(~F.col("repeats_own"))
    shared_df = distinct_df.groupBy("span").agg(
        F.count("*").alias("count"), F.min("_id").alias("first_id")
    )
    shared_df = materialize_step(shared_df.filter(F.col("count") > 1))
    matched_df = skew_aware_join(
        distinct_df, shared_df, ["span"], "inner", traffic=shared_df
    )
    columns = [*IDENTITY_COLUMNS, "first", "end", "is_mark"]
    matched_df = matched_df.select(
        *columns, (F.col("_id") > F.col("first_id")).alias("is_later")
    )
    return materialize_step(
        matched_df.union(spans_df.filter("repeats_own").select(*columns, "repeats_own"))
    )


def _find_sentence_boundaries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries as word offsets, including the final end, and each text's sentence offsets."""
    last_byte = words.data[words.ends - 1]
    penultimate_byte = words.data[words.ends - 2]
    ends_sentence = np.isin(last_byte, _STOPS) | (
        np.isin(last_byte, _CLOSERS) & np.isin(penultimate_byte, _STOPS)
    )
    is_boundary = np.append(True, ends_sentence)
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[words.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return bounds, np.searchsorted(bounds, words.offsets)


def _extract_sentence_spans(
    texts: pa.Array, rule: SpanRule, hasher: RangeHasher
) -> pa.Array:
    """Extract the span starting at each sentence and the span ending at it, where they fit within the text.

    The result also includes the minimizers of the text's word runs, flagged by ``is_mark``.
    """
    words = find_words(texts)
    bounds, offsets = _find_sentence_boundaries(words)
    sentence_indices = np.arange(len(bounds) - 1)
    text_indices = offsets_to_row_indices(offsets)
    ends = rule.reach(bounds)
    starts = len(sentence_indices) - rule.reach(-bounds[::-1])[::-1]
    fits_forward = ends <= offsets[text_indices + 1]
    fits_backward = (starts >= offsets[text_indices]) & (
        ends.take(starts, mode="clip") != sentence_indices + 1
    )
    is_valid = np.column_stack([fits_backward, fits_forward])
    starts = np.column_stack([starts, sentence_indices])[is_valid]
    ends = np.column_stack([sentence_indices + 1, ends])[is_valid]

    hashes = xxh64(words.data, words.starts, words.ends)
    minimizer_words = -(-rule.run_words // 2)
    minimizers = _find_minimizers(
        hashes,
        _find_run_starts(words, bounds, rule),
        rule.run_words,
        minimizer_words,
        hasher,
    )
    is_minimizer = np.arange(len(starts) + len(minimizers)) >= len(starts)
    starts = np.append(bounds[starts], minimizers)
    ends = np.append(bounds[ends], minimizers + minimizer_words)
    return _to_span_lists(
        words, hasher(hashes, starts, ends) + is_minimizer, starts, ends, is_minimizer
    )


def _extract_word_runs(
    texts: pa.Array, rule: SpanRule, hasher: RangeHasher
) -> pa.Array:
    words = find_words(texts)
    starts = _find_run_starts(words, _find_sentence_boundaries(words)[0], rule)
    hashes = hasher(
        xxh64(words.data, words.starts, words.ends), starts, starts + rule.run_words
    )
    return _to_span_lists(
        words, hashes, starts, starts + rule.run_words, np.zeros(len(starts), bool)
    )


def _find_run_starts(words: Words, bounds: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the start index of each word run that has no sentence span between its first and last words."""
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - rule.run_words + 1, 0)
    )
    span_ends = bounds.take(np.append(rule.reach(bounds), len(bounds)), mode="clip")
    return starts[
        span_ends[offsets_to_row_indices(bounds)[starts] + 1] >= starts + rule.run_words
    ]


def _find_minimizers(
    hashes: np.ndarray,
    run_starts: np.ndarray,
    run_words: int,
    minimizer_words: int,
    hasher: RangeHasher,
) -> np.ndarray:
    """Return the start of each run's minimum-hash n-gram. Identical runs share a minimizer, as do most adjacent runs."""
    positions = np.arange(len(hashes) - minimizer_words + 1)
    window_min = (
        hasher(hashes, positions, positions + minimizer_words).view(np.int64)
        >> 32
        << 32
        | positions
    )
    for _ in range(run_words - minimizer_words):
        window_min = np.minimum(window_min[:-1], window_min[1:])
    minimizers = window_min[run_starts] & 0xFFFFFFFF
    return minimizers[changes(minimizers)]


def _to_span_lists(
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_minimizer: np.ndarray,
) -> pa.Array:
    """Group word ranges into one list per text, with positions relative to that text's first word."""
    position_order = np.argsort(starts, kind="stable")
    hashes, starts, ends, is_minimizer = (
        values[position_order] for values in (hashes, starts, ends, is_minimizer)
    )
    text_indices = offsets_to_row_indices(words.offsets)[starts]
    hash_order = np.argsort(hashes, kind="stable")
    repeats_in_text = np.empty(len(hash_order), bool)
    repeats_in_text[hash_order] = ~(
        changes(hashes[hash_order]) | changes(text_indices[hash_order])
    )
    starts, ends = (
        (positions - words.offsets[text_indices]).astype(np.int32)
        for positions in (starts, ends)
    )
    spans = pa.StructArray.from_arrays(
        [hashes.view(np.int64), starts, ends, is_minimizer, repeats_in_text],
        ["span", "first", "end", "is_mark", "repeats_own"],
    )
    return to_list_array(
        spans, np.searchsorted(text_indices, np.arange(len(words.offsets)))
    )


def _remove_spans(
    texts: pa.Array, cuts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, (data, byte_offsets) = find_words(texts), from_binary_array(texts)
    (bounds, sentence_offsets), (cuts, cut_offsets) = _find_sentence_boundaries(
        words
    ), from_list_array(cuts)
    offsets = words.offsets
    size = len(words.starts) + 1
    cut_starts, cut_ends = (
        offsets[offsets_to_row_indices(cut_offsets)] + positions
        for positions in np.divmod(cuts, 2**32)
    )
    is_removed = (
        np.bincount(cut_starts, minlength=size) - np.bincount(cut_ends, minlength=size)
    ).cumsum()[:-1] > 0

    # Split each text into segments: one for its leading whitespace, then one per word.
    starts = words.starts - 2 * offsets_to_row_indices(offsets) - 1
    lengths = np.diff(np.insert(starts, offsets, byte_offsets))
    keep_mask = np.insert(~is_removed, offsets[:-1], True)
    output_offsets = lengths_to_offsets(lengths * keep_mask)[
        offsets + np.arange(len(offsets))
    ]
    output_texts = to_binary_array(
        data[np.repeat(keep_mask, lengths)], output_offsets, pa.string()
    )
    has_removed_words = row_sums(is_removed, bounds, np.int64) > 0
    return (
        output_texts,
        np.diff(sentence_offsets),
        row_sums(has_removed_words, sentence_offsets, np.int64),
    )
