"""Tests for sentence span deduplication, using hand-written cases and a brute-force reference."""

from __future__ import annotations

import random

import pytest

from fleetgauge.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    collect_records,
)


def reference_remove_spans(texts: list[list[str]], rule: SpanRule) -> list[list[str]]:
    def meets_min_length(span: list[str]) -> bool:
        num_words = len("".join(span).split())
        return num_words >= rule.enough_words or (
            len(span) >= rule.sentences and num_words >= rule.min_words
        )

    seen, results = set(), []
    for sentences in texts:
        spans, removed, num_sentences = set(), set(), len(sentences)
        for anchor in range(num_sentences):
            for candidates in (
                [(anchor, end) for end in range(anchor + 1, num_sentences + 1)],
                [(start, anchor + 1) for start in range(anchor, -1, -1)],
            ):
                spans.update(
                    [
                        (start, end)
                        for start, end in candidates
                        if meets_min_length(sentences[start:end])
                    ][:1]
                )
        for start, end in sorted(spans):
            words = tuple("".join(sentences[start:end]).split())
            removed.update(range(start, end) if words in seen else ())
            seen.add(words)
        results.append(
            [sentence for i, sentence in enumerate(sentences) if i not in removed]
        )
    return results


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=1, enough_words=1000)]
)
def test_span_removal_matches_brute_force(spark, as_if_large, rule):
    rng = random.Random(0)
    sentence_pool = [
        generate_text(rng, num_words, "de").replace(".", "")
        for num_words in (1, 2, 3, 5, 6, 8, 9, 12, 25)
    ]
    sentence_pool = [
        sentence + terminator
        for sentence, terminator in zip(
            sentence_pool, [". ", "!  ", "?\n", '." ', "\n\n"] * 2
        )
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(150)]
    rows = collect_by_doc_id(
        remove_repeated_spans(documents(spark, enumerate(map("".join, texts))), rule)
    )
    for doc_id, (text, expected) in enumerate(
        zip(texts, reference_remove_spans(texts, rule))
    ):
        row = rows[doc_id]
        assert (row["text"], row["n_sentences"], row["n_removed"]) == (
            "".join(expected),
            len(text),
            len(text) - len(expected),
        )


def test_keeps_only_first_occurrence_of_passage(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_prefix = generate_text(rng, 80_000)
    suffix = generate_text(rng, 30)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Yes. No. Maybe.",
        "Yes. No. Maybe.",
        *(generate_text(rng, 200) for _ in range(30)),
    ]
    rows = [
        (-1, f"  {passage}"),
        (-2, f"{passage}\nAgain:\n{passage}"),
        (900, f"{long_prefix} {passage} {suffix}"),
    ]
    rows += [*enumerate(clean_texts), (None, passage.replace(" ", "\t"))]
    result = collect_by_doc_id(remove_repeated_spans(documents(spark, rows)))
    assert [result[doc_id]["text"] for doc_id in (-2, -1, None)] == [
        f"{passage}\nAgain:\n",
        "  ",
        "",
    ]
    assert result[900]["text"] == f"{long_prefix} {suffix}"
    assert [result[doc_id]["text"] for doc_id in range(len(clean_texts))] == clean_texts


def test_removes_long_duplicate_passages_inside_long_sentences(spark):
    rng = random.Random(3)

    def generate_clause(num_words: int, lang: str = "en") -> str:
        return generate_text(rng, num_words, lang).replace(".", "") + " "

    passages = [
        generate_clause(50),
        generate_clause(300),
        f"{generate_clause(30)}end. {generate_clause(9)}end. {generate_clause(35)}",
    ]
    cases = []
    for passage, remainder in [
        *((passage, "") for passage in passages),
        (generate_clause(49),) * 2,
    ]:
        first_text = generate_clause(25, "de") + passage + generate_clause(25, "de")
        prefix = generate_clause(30, "fi")
        suffix = generate_clause(7, "fi")
        cases += [
            (first_text, first_text),
            (prefix + passage + suffix, prefix + remainder + suffix),
        ]
    repeated_clause = generate_clause(60)
    cases.append(
        (f"{repeated_clause}and {repeated_clause}too", f"{repeated_clause}and too")
    )
    rows = collect_by_doc_id(
        remove_repeated_spans(documents(spark, enumerate(text for text, _ in cases)))
    )
    assert [rows[doc_id]["text"] for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert [rows[doc_id]["n_removed"] for doc_id in range(len(cases))] == [
        0,
        1,
        0,
        1,
        0,
        3,
        0,
        0,
        1,
    ]


def test_identical_rows_are_not_deduplicated_against_each_other(spark):
    text = generate_text(random.Random(2), 40)
    result = collect_records(
        remove_repeated_spans(
            documents(spark, [(1, text), (1, text), (2, text), (2, text)])
        )
    )
    assert sorted((row["doc_id"], row["text"]) for row in result) == [
        (1, text),
        (1, text),
        (2, ""),
        (2, ""),
    ]
