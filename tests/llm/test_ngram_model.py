"""Tests for the Bloom filter n-gram language model, checked against exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm.bloom import build_shard, dequantize_levels, probe_levels
from fleetgauge.llm.ngram_model import score_texts, train_ngram_model
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lowercase_words,
    generate_text,
    collect_records,
)

END = " "


class ReferenceNgramModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.counts = Counter(
            ngram for text in texts for ngrams in self.ngrams(text) for ngram in ngrams
        )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        self.tokens = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    def ngrams(self, text):
        """Return the n-grams ending at each token."""
        tokens = (END, *lowercase_words(text), END)
        ends = range(2, len(tokens) + 1)
        return [
            [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]
            for end in ends
        ]

    def scores(self, text) -> tuple[float, float]:
        base_score = score = 0.0
        for unigram, *higher_order_ngrams in self.ngrams(text):
            probability = (self.counts[unigram] + 0.5) / (
                self.tokens + 0.5 * (self.successors[()] + 1)
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                if context_count := self.counts[ngram[:-1]]:
                    probability = (
                        max(self.counts[ngram] - 1, 0)
                        + self.successors[ngram[:-1]] * probability
                    ) / context_count
            score += math.log10(probability)
        return base_score, score


@pytest.fixture(scope="module")
def texts():
    """Generate texts from a fixed pool of phrases so that they contain recurring n-grams."""
    rng = random.Random(0)
    phrases = [generate_text(rng, rng.randint(1, 5)) for _ in range(300)]
    return [" ".join(rng.choices(phrases, range(300), k=30)) for _ in range(120)]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    (keys, absent_keys), counts = rng.integers(
        0, 2**64, (2, 20_000), np.uint64
    ), rng.zipf(1.6, 20_000)
    shard = build_shard(keys, counts, 1.5, 16)
    probe_results = (
        probe_levels(shard, np.array([0, len(shard)]), probe_keys, 1.5)
        for probe_keys in (keys, absent_keys)
    )
    present_estimates, absent_estimates = (
        dequantize_levels(levels, 1.5) for levels in probe_results
    )
    assert (present_estimates >= counts / math.sqrt(1.5)).all()
    assert (
        np.mean(present_estimates > counts * math.sqrt(1.5)) < 0.01
        and np.mean(absent_estimates > 0) < 0.01
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_within_quantization_error(spark, texts, order):
    train_texts = [*texts[:100], *EDGE_CASE_TEXTS]
    eval_texts = [*texts[90:], *EDGE_CASE_TEXTS, "never seen before", " ".join(texts)]
    model = train_ngram_model(documents(spark, enumerate(train_texts)), order)
    reference = ReferenceNgramModel(train_texts, order)
    assert (model.tokens, model.vocabulary) == (
        reference.tokens,
        reference.successors[()],
    )
    rows = collect_by_doc_id(
        score_texts(documents(spark, enumerate(eval_texts)), model)
    )
    for doc_id, text in enumerate(eval_texts):
        (base_score, score), tokens = reference.scores(text), [
            *lowercase_words(text),
            END,
        ]
        assert rows[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(reference.counts[(token,)] > 0 for token in tokens),
            "base_score": pytest.approx(base_score),
            "score": pytest.approx(score, rel=0.04, abs=0.2),
        }


def test_held_out_text_outscores_permuted_text_and_shuffle_path_matches_broadcast(
    spark, as_if_large, texts
):
    model = train_ngram_model(documents(spark, enumerate(texts[:100])))
    permuted_text = " ".join(
        random.Random(1).sample(texts[-1].split(), len(texts[-1].split()))
    )
    docs = documents(
        spark,
        [
            *enumerate([texts[-1], permuted_text, *EDGE_CASE_TEXTS]),
            (None, "a"),
            (None, "a"),
            (None, "b"),
        ],
    )
    scores_df = score_texts(docs, model)
    rows = collect_by_doc_id(scores_df)
    assert rows[0]["score"] > rows[0]["base_score"] > rows[1]["score"]
    assert_same_rows(score_texts(docs, model, max_broadcast_bytes=0), scores_df)


def test_scores_with_many_blocks_and_replicated_shards_match_broadcast(spark, texts):
    model = train_ngram_model(documents(spark, enumerate(texts[:40])))
    docs = documents(
        spark,
        [
            *enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(texts)]),
            *[(7, texts[7])] * 60,
        ],
    )
    assert_same_rows(
        score_texts(docs, model, max_broadcast_bytes=0, block_bytes=2000),
        score_texts(docs, model),
    )
    assert (
        collect_records(score_texts(documents(spark, []), model, max_broadcast_bytes=0))
        == []
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 0])
def test_model_trained_on_empty_corpus_assigns_probability_one(
    spark, max_broadcast_bytes
):
    model = train_ngram_model(documents(spark, []))
    (row,) = collect_records(
        score_texts(documents(spark, [(1, "a b")]), model, max_broadcast_bytes)
    )
    assert row == {
        "doc_id": 1,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0.0,
        "score": 0.0,
    }
