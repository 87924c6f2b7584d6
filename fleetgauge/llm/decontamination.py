"""Benchmark decontamination: detect documents that contain a copied or paraphrased benchmark item.

Overlapping passages of each document are compared with benchmark passages by cosine similarity in a latent
semantic space (:mod:`fleetgauge.llm.latent`). Each item is represented less accurately as more items share the space,
so the threshold is calibrated on items injected throughout the corpus, and exact word n-grams are also matched.
The words around each similar passage or shared n-gram are then verified against the full item, using
their longest common subsequence (LCS) and the presence of the item's answer.
Documents are never shuffled. The benchmark is broadcast in size-limited blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_list_array,
    changes,
    order_by_length_desc,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    ranks_in_runs,
    row_sums,
)
from fleetgauge.llm.documents import (
    ROW_BYTES,
    annotate_texts,
    sum_over_texts,
    text_column,
)
from fleetgauge.llm.hashing import RangeHasher
from fleetgauge.llm.latent import (
    PASSAGE_WORDS,
    HashedWords,
    embed_windows,
    fit_term_vectors,
    hash_words,
)
from fleetgauge.workspace import materialize_step

_LEAKS_TYPE = "array<struct<overlap: double, item_id: long, has_answer: boolean>>"
_COSINE_BATCH_SIZE = 1 << 21
_VERIFY_BATCH_WORDS = 1 << 18
_HIT_BATCH_SIZE = 1 << 18
_NGRAM_WORDS = 4
_PARTS = 62
_STRIDE = PASSAGE_WORDS // 2
# Target recall and minimum sample size for threshold calibration. One paraphrase is injected per corpus segment.
_PLANTED_RECALL, _LEAST_PLANTINGS = 0.99, 4096
_SEGMENT_WORDS = 3 * PASSAGE_WORDS
_INJECTION_BATCH_SIZE = 1 << 9
_COSINE_STEPS = 1 << 12


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``. This threshold is lowered for
    items shorter than a passage, or if calibration requires it. Any shared word 4-gram is also a candidate, so
    exact copies are always found. Overlap is the fraction of the item's words in its longest common subsequence
    with the words around the candidate. A leak requires an overlap of at least ``copy_overlap``, or at least
    ``paraphrase_overlap`` if the answer appears verbatim. An item without an answer is treated as a completion
    task whose answer is its last ``closing_words`` words. These may also be paraphrased: the fraction
    ``paraphrase_overlap`` of them must appear in order within a window of twice their length. A partial match of
    a long item is a leak if one full passage reaches ``copy_overlap``.
    At least ``min_words`` words must match, so shorter items are never detected.
    """

    min_cosine: float = 0.7
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    closing_words: int = 5
    min_words: int = 6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    rank: int = 128,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Add a ``leaks`` column with the ``overlap``, ``item_id`` and ``has_answer`` of each item found in the text.

    Leaks are sorted by overlap, then item id, both descending. ``benchmark`` has ``item_id``, ``text`` and
    optionally ``answer``. It is processed in blocks of about ``block_bytes``, each with a latent space of
    ``rank`` dimensions. Null and empty texts never match on either side, and an empty benchmark yields no
    leaks. Benchmark items are deduplicated, while duplicate documents each get a result.
    """
    annotated_df = docs.withColumn("leaks", F.array().cast(_LEAKS_TYPE))
    for block_id, items in enumerate(_blocks(benchmark, block_bytes)):
        if block_id:
            annotated_df = materialize_step(annotated_df)
        words = hash_words(items["text"].combine_chunks(), RangeHasher())
        index = _BenchmarkIndex(
            items, words, fit_term_vectors(docs, words, rank), rules, docs
        )
        annotated_df = annotate_texts(
            annotated_df, index.leaks, f"_found {_LEAKS_TYPE}"
        )
        annotated_df = annotated_df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", "_found"), asc=False)
        ).drop("_found")
    return annotated_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_leaks` reports no leaks."""
    annotated_df = find_leaks(
        docs.select("text", F.struct("*").alias("row")), benchmark, rules
    )
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def common_subsequence_lengths(
    a: np.ndarray,
    a_starts: np.ndarray,
    a_lengths: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    b_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common subsequence length for each pair of ranges in ``a`` and ``b``.

    The current rows of all dynamic programming tables are concatenated, each prefixed with a sentinel cell and
    offset above the preceding rows' values, so one cumulative maximum advances every table by a word of ``a``.
    """
    order, active_counts = order_by_length_desc(a_lengths)
    a_starts = a_starts[order]
    widths = b_lengths[order] + 1
    offsets = lengths_to_offsets(widths)
    columns = b.take(concat_ranges(b_starts[order] - 1, widths), mode="clip")
    dp_row = np.repeat(offsets[:-1], widths)
    for step, count in enumerate(active_counts):
        cells = dp_row[: offsets[count]]
        matches = columns[: len(cells)] == np.repeat(
            a[a_starts[:count] + step], widths[:count]
        )
        matches[offsets[:count]] = False
        match_indices = np.flatnonzero(matches)
        cells[match_indices] = cells[match_indices - 1] + 1
        np.maximum.accumulate(cells, out=cells)
    return (dp_row[offsets[1:] - 1] - offsets[:-1])[np.argsort(order)]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    answer = F.make_valid_utf8(F.coalesce(answer, F.lit("")))
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_column().alias("text"),
        answer.alias("answer"),
    )
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer") + ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = -(-total_bytes // block_bytes)
    schema = pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
    )
    for block_id in range(num_blocks):
        block = (
            items.filter(
                F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        if len(block):
            yield block.cast(schema).sort_by("item_id")


def _iter_segment_batches(
    words: HashedWords, turns: int
) -> Iterator[tuple[HashedWords, np.ndarray]]:
    """Yield batches of fixed-length segments covering all texts ``turns`` times, with each segment's pass index.

    The last segment of a text is padded by wrapping around to the start of that text.
    """
    lengths = np.diff(words.offsets)
    text_indices = offsets_to_row_indices(
        lengths_to_offsets(-(-lengths // _SEGMENT_WORDS) * turns)
    )
    segments = np.stack([text_indices, *np.divmod(ranks_in_runs(text_indices), turns)])
    for batch_start in range(0, len(text_indices), _INJECTION_BATCH_SIZE):
        rows, segment_indices, pass_indices = segments[
            :, batch_start : batch_start + _INJECTION_BATCH_SIZE
        ]
        positions = (
            segment_indices[:, None] * _SEGMENT_WORDS + np.arange(_SEGMENT_WORDS)
        ) % lengths[rows, None]
        hashes = words.hashes.take(words.offsets[rows, None] + positions).ravel()
        yield HashedWords(
            hashes, np.arange(len(rows) + 1) * _SEGMENT_WORDS
        ), pass_indices


def _ngrams(
    words: HashedWords, n: int, hasher: RangeHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position within the text of every word n-gram."""
    counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    rows = offsets_to_row_indices(lengths_to_offsets(counts))
    return hasher(words.hashes, starts, starts + n), rows, starts - words.offsets[rows]


def _split_into_batches(
    columns: np.ndarray, sizes: np.ndarray, limit: int
) -> list[np.ndarray]:
    """Split the last axis into batches whose total ``sizes`` exceed ``limit`` by at most one element's size."""
    return np.split(columns, np.flatnonzero(changes(sizes.cumsum() // limit)), axis=-1)[
        1:
    ]


class _BenchmarkIndex:
    """Search index for matching texts against one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        words: HashedWords,
        term_vectors: np.ndarray,
        rules: LeakRules,
        docs: DataFrame,
    ):
        self._ids = items["item_id"].combine_chunks()
        self._words = words
        self._lengths = np.diff(words.offsets)
        self._term_vectors = term_vectors
        self._rules = rules
        self._hasher = RangeHasher()
        min_lcs_lengths = np.minimum(
            rules.paraphrase_overlap * self._lengths, rules.copy_overlap * PASSAGE_WORDS
        )
        self._least_in_common = np.maximum(np.floor(min_lcs_lengths), rules.min_words)

        windows = embed_windows(words, term_vectors)
        has_min_words = self._lengths[windows[1]] >= rules.min_words
        vectors, self._items, self._starts = (
            values[has_min_words] for values in windows
        )
        # Surrounding words lower a short item's cosine similarity. Scale each vector so that its threshold is 1.
        fill_ratios = np.minimum(self._lengths[self._items] / PASSAGE_WORDS, 1)
        self._vectors = (
            vectors / (rules.min_cosine * fill_ratios[:, None] ** 0.25)
        ).astype(np.float32)
        self._threshold = self._calibrated_threshold(docs)

        self._ngram_words = max(1, min(_NGRAM_WORDS, rules.min_words))
        ngrams = _ngrams(words, self._ngram_words, RangeHasher())
        order = np.argsort(ngrams[0])
        order = order[self._lengths[ngrams[1][order]] >= rules.min_words]
        self._ngrams = ngrams[0][order]
        self._ngram_items, self._ngram_starts = (
            values[order].astype(np.int32) for values in ngrams[1:]
        )

        answers = hash_words(items["answer"].combine_chunks(), RangeHasher())
        answer_lengths = np.diff(answers.offsets)
        suffix_lengths = np.minimum(self._lengths, rules.closing_words)
        self._answer_lengths = np.where(
            answer_lengths > 0, answer_lengths, suffix_lengths
        )
        self._is_answered = answer_lengths > 0
        self._answers = RangeHasher()(
            answers.hashes, answers.offsets[:-1], answers.offsets[1:]
        )

    def leaks(self, texts: pa.Array) -> list[pa.Array]:
        words = hash_words(texts, self._hasher)
        verified = [
            self._check(words, *candidates) for candidates in self._candidates(words)
        ]
        rows, items, lcs_lengths, has_answer = np.concatenate(
            [np.zeros((4, 0), np.int64), *verified], axis=1
        )
        order = np.lexsort((-has_answer, -lcs_lengths, items, rows))
        best = order[changes(rows[order]) | changes(items[order])]
        fields = [
            lcs_lengths[best] / self._lengths[items[best]],
            self._ids.take(items[best]),
            has_answer[best] > 0,
        ]
        leaks = pa.StructArray.from_arrays(fields, ["overlap", "item_id", "has_answer"])
        return [
            to_list_array(leaks, np.searchsorted(rows[best], np.arange(len(texts) + 1)))
        ]

    def _calibrated_threshold(self, docs: DataFrame) -> float:
        """Return the scaled cosine threshold, at most 1, that meets the target recall at ``paraphrase_overlap``."""
        if not len(self._vectors):
            return 1.0

        def compute_histogram(turns: int) -> np.ndarray:
            return sum_over_texts(
                docs, partial(self._count_plantings, turns=turns), (_COSINE_STEPS + 1,)
            )

        counts = compute_histogram(1)
        if not counts.any():
            return 1.0
        if counts.sum() < _LEAST_PLANTINGS:
            counts = compute_histogram(-(-_LEAST_PLANTINGS // counts.sum()))
        return (
            int(np.searchsorted(counts.cumsum(), (1 - _PLANTED_RECALL) * counts.sum()))
            / _COSINE_STEPS
        )

    def _count_plantings(self, counts: np.ndarray, texts: pa.Array, turns: int) -> None:
        for segments, pass_indices in _iter_segment_batches(
            hash_words(texts, self._hasher), turns
        ):
            bins = (
                np.clip(self._planted_cosines(segments, pass_indices), 0, 1)
                * _COSINE_STEPS
            )
            counts += np.bincount(bins.astype(np.intp), minlength=len(counts))

    def _planted_cosines(self, segments: HashedWords, turns: np.ndarray) -> np.ndarray:
        """Inject a simulated paraphrase into each segment in place and return its highest scaled cosine similarity.

        The segment's hash and pass index determine which passage is injected and at what offset.
        """
        hashes, offsets = segments
        seeds = (self._hasher(hashes, offsets[:-1], offsets[1:]) >> 24).astype(
            np.int64
        ) + turns
        passages = seeds % len(self._vectors)
        shifts = seeds // len(self._vectors) % _STRIDE
        items = self._items[passages]
        starts = self._starts[passages]
        lengths = np.minimum(self._lengths[items] - starts, PASSAGE_WORDS)
        keep_mask = changes(
            np.floor(np.arange(PASSAGE_WORDS) * self._rules.paraphrase_overlap)
        )
        segment_indices, positions = np.nonzero(
            keep_mask & (np.arange(PASSAGE_WORDS) < lengths[:, None])
        )
        injected_hashes = self._words.hashes[
            (self._words.offsets[items] + starts)[segment_indices] + positions
        ]
        hashes[(offsets[:-1] + PASSAGE_WORDS + shifts)[segment_indices] + positions] = (
            injected_hashes
        )
        windows = embed_windows(segments, self._term_vectors)[0].reshape(
            len(passages), -1, self._vectors.shape[1]
        )
        return np.einsum("ijk,ik->ij", windows, self._vectors[passages]).max(axis=1)

    def _near_passages(self, words: HashedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text index, item index, estimated item start in the text) for similar passages."""
        vectors, rows, starts = embed_windows(words, self._term_vectors)
        batch_size = max(1, _COSINE_BATCH_SIZE // max(1, len(self._vectors)))
        for batch_start in range(0, len(vectors), batch_size):
            hits = np.flatnonzero(
                vectors[batch_start : batch_start + batch_size] @ self._vectors.T
                >= self._threshold
            )
            windows = batch_start + hits // len(self._vectors)
            passages = hits % len(self._vectors)
            yield rows[windows], self._items[passages], starts[windows] - self._starts[
                passages
            ]

    def _shared_ngrams(self, words: HashedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text index, item index, estimated item start in the text) for exact n-gram matches."""
        hashes, rows, starts = _ngrams(words, self._ngram_words, self._hasher)
        lower_bounds = np.searchsorted(self._ngrams, hashes)
        matched = np.flatnonzero(lower_bounds < len(self._ngrams))
        matched = matched[self._ngrams[lower_bounds[matched]] == hashes[matched]]
        counts = (
            np.searchsorted(self._ngrams, hashes[matched], side="right")
            - lower_bounds[matched]
        )
        for ngrams, sizes in _split_into_batches(
            np.stack([matched, counts]), counts, _HIT_BATCH_SIZE
        ):
            text_hits = np.repeat(ngrams, sizes)
            item_hits = concat_ranges(lower_bounds[ngrams], sizes)
            hits = [
                rows[text_hits],
                self._ngram_items[item_hits],
                starts[text_hits] - self._ngram_starts[item_hits],
            ]
            yield tuple(np.unique(hits, axis=1))

    def _candidates(self, words: HashedWords) -> Iterator[np.ndarray]:
        """Yield size-limited batches of candidates to verify, as (text index, item index, range start, range width)."""
        for row, item, shift in itertools.chain(
            self._near_passages(words), self._shared_ngrams(words)
        ):
            text_start = words.offsets[row]
            text_end = words.offsets[row + 1]
            length = self._lengths[item]
            aligned_start = text_start + shift
            start = np.maximum(aligned_start - length // 2, text_start)
            end = (
                aligned_start
                + np.maximum(length, PASSAGE_WORDS)
                + length // 2
                + self._answer_lengths[item]
            )
            width = np.minimum(end, text_end) - start
            for batch in _split_into_batches(
                np.stack([row, item, start, width]), width + length, _VERIFY_BATCH_WORDS
            ):
                passes_prefilter = (
                    self._most_in_common(words, *batch[1:])
                    >= self._least_in_common[batch[1]]
                )
                if passes_prefilter.any():
                    yield np.unique(batch[:, passes_prefilter], axis=1)

    def _most_in_common(
        self,
        words: HashedWords,
        items: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        """Compute a cheap upper bound on each LCS length by counting the item's words in or near the range.

        The span covered by the ranges is split into chunks, and each word gets a bitmask of the chunks containing it.
        """
        start, end = starts.min(), (starts + widths).max()
        chunk_size = (end - start) // _PARTS + 1
        masks = np.zeros(1 << 16, np.int64)
        np.bitwise_or.at(
            masks,
            words.hashes[start:end].astype(np.uint16),
            1 << np.arange(end - start) // chunk_size,
        )
        range_masks = (2 << (starts + widths - start) // chunk_size) - (
            1 << (starts - start) // chunk_size
        )
        lengths = self._lengths[items]
        item_hashes = self._words.hashes[
            concat_ranges(self._words.offsets[items], lengths)
        ].astype(np.uint16)
        return row_sums(
            (masks.take(item_hashes) & np.repeat(range_masks, lengths)) != 0,
            lengths_to_offsets(lengths),
            np.int64,
        )

    def _check(
        self,
        words: HashedWords,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates and return (text index, item index, LCS length, has_answer) for each confirmed leak."""
        rules, lengths = self._rules, self._lengths[items]
        lcs_lengths = common_subsequence_lengths(
            self._words.hashes,
            self._words.offsets[items],
            lengths,
            words.hashes,
            starts,
            widths,
        )
        is_similar = (lcs_lengths >= rules.min_words) & (
            lcs_lengths / lengths >= rules.paraphrase_overlap
        )
        has_answer = np.zeros(len(items), bool)
        is_qa = is_similar & self._is_answered[items]
        is_completion = is_similar & ~self._is_answered[items]
        has_answer[is_qa] = self._has_answer(
            words, items[is_qa], starts[is_qa], widths[is_qa]
        )
        has_answer[is_completion] = self._has_closing(
            words, items[is_completion], starts[is_completion], widths[is_completion]
        )
        is_leak = is_similar & (
            has_answer | (lcs_lengths / lengths >= rules.copy_overlap)
        )
        min_passage_lcs = max(rules.min_words, rules.copy_overlap * PASSAGE_WORDS)
        is_partial = (
            ~is_leak & (lengths > PASSAGE_WORDS) & (lcs_lengths >= min_passage_lcs)
        )
        is_leak[is_partial] = self._has_passage(
            words, items[is_partial], starts[is_partial], widths[is_partial]
        )
        return np.stack([rows, items, lcs_lengths, has_answer])[:, is_leak]

    def _has_answer(
        self,
        words: HashedWords,
        items: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        offsets = lengths_to_offsets(widths)
        positions = np.arange(offsets[-1])
        range_ids = offsets_to_row_indices(offsets)
        ends = np.minimum(
            positions + self._answer_lengths[items[range_ids]], offsets[range_ids + 1]
        )
        matches = (
            self._hasher(words.hashes[concat_ranges(starts, widths)], positions, ends)
            == self._answers[items[range_ids]]
        )
        return row_sums(matches, offsets, np.int64) > 0

    def _has_closing(
        self,
        words: HashedWords,
        items: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        lengths = self._answer_lengths[items]
        suffix_starts = self._words.offsets[items + 1] - lengths
        return self._holds(
            words,
            suffix_starts,
            lengths,
            starts,
            widths,
            self._rules.paraphrase_overlap,
        )

    def _has_passage(
        self,
        words: HashedWords,
        items: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        """Check whether each range contains a passage of its item.

        Passages overlap by half, and the last one is aligned to the end of the item.
        """
        last_starts = self._lengths[items] - PASSAGE_WORDS
        offsets = lengths_to_offsets(-(-last_starts // _STRIDE) + 1)
        range_ids = offsets_to_row_indices(offsets)
        passage_starts = self._words.offsets[items[range_ids]] + np.minimum(
            ranks_in_runs(range_ids) * _STRIDE, last_starts[range_ids]
        )
        lengths = np.full(len(range_ids), PASSAGE_WORDS)
        matches = self._holds(
            words,
            passage_starts,
            lengths,
            starts[range_ids],
            widths[range_ids],
            self._rules.copy_overlap,
        )
        return row_sums(matches, offsets, np.int64) > 0

    def _holds(
        self,
        words: HashedWords,
        span_starts: np.ndarray,
        lengths: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        min_overlap: float,
    ) -> np.ndarray:
        """Check whether each benchmark span matches its text range.

        At least the fraction ``min_overlap`` of its words must appear in order within a window of twice its length.
        """
        hashes = self._words.hashes
        min_lcs_lengths = min_overlap * lengths
        matches = min_lcs_lengths <= 0
        for spans in _split_into_batches(
            np.arange(len(span_starts)), widths, _VERIFY_BATCH_WORDS
        ):
            range_lcs = common_subsequence_lengths(
                hashes,
                span_starts[spans],
                lengths[spans],
                words.hashes,
                starts[spans],
                widths[spans],
            )
            spans = spans[range_lcs >= min_lcs_lengths[spans]]
            span_ids = np.repeat(spans, widths[spans])
            positions = concat_ranges(starts[spans], widths[spans])
            sizes = np.minimum(
                2 * lengths[span_ids], starts[span_ids] + widths[span_ids] - positions
            )
            for span, position, size in _split_into_batches(
                np.stack([span_ids, positions, sizes]), sizes, _VERIFY_BATCH_WORDS
            ):
                window_lcs = common_subsequence_lengths(
                    hashes,
                    span_starts[span],
                    lengths[span],
                    words.hashes,
                    position,
                    size,
                )
                matches[span[window_lcs >= min_lcs_lengths[span]]] = True
        return matches
