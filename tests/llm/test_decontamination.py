"""Tests for benchmark decontamination: SVD and LCS against reference implementations, and injected leaks."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import jobs
from fleetgauge.llm.decontamination import (
    LeakRules,
    _BenchmarkIndex,
    common_subsequence_lengths,
    drop_contaminated,
    find_leaks,
)
from fleetgauge.llm.documents import ROW_BYTES
from fleetgauge.llm.hashing import RangeHasher
from fleetgauge.llm.latent import (
    PADDING_TERM,
    split_passages,
    embed_windows,
    fit_term_vectors,
    hash_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    collect_records,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def hash_texts(texts):
    return hash_words(pa.array(texts, pa.string()), RangeHasher())


def replace_every_nth_word(text: str, n: int, rng: random.Random) -> str:
    return " ".join(
        generate_text(rng, 1, "fi") if i % n == 1 else word
        for i, word in enumerate(text.split())
    )


def test_common_subsequence_lengths_match_reference_lcs():
    def reference_lcs_length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            prev_row, row = row, [0]
            for col, y in enumerate(b):
                row.append(
                    prev_row[col] + 1 if x == y else max(row[-1], prev_row[col + 1])
                )
        return row[-1]

    rng = np.random.default_rng(0)
    (a, b), (a_starts, a_lengths, b_starts, b_lengths) = rng.integers(
        0, 4, (2, 100)
    ), rng.integers(0, 40, (4, 60))
    expected = [
        reference_lcs_length(a[i : i + m], b[j : j + n])
        for i, m, j, n in zip(a_starts, a_lengths, b_starts, b_lengths)
    ]
    assert (
        common_subsequence_lengths(
            a, a_starts, a_lengths, b, b_starts, b_lengths
        ).tolist()
        == expected
    )


def test_distributed_decomposition_matches_dense_svd(spark):
    rng = random.Random(0)
    texts = [
        text for copies in range(1, 11) for text in [generate_text(rng, 30)] * copies**2
    ]
    terms = split_passages(hash_texts(texts)).terms
    vocabulary = np.setdiff1d(terms, PADDING_TERM)
    has_term = (terms[:, :, None] == vocabulary).any(axis=1)
    idf = np.log((2 + len(terms)) / (1 + has_term.sum(axis=0)))
    tfidf = has_term * idf / np.linalg.norm(has_term * idf, axis=1, keepdims=True)

    singular_vectors = (
        fit_term_vectors(documents(spark, enumerate(texts)), hash_texts([]), rank=6)[
            vocabulary
        ]
        / idf[:, None]
    )
    assert np.abs(np.linalg.svd(tfidf)[2][:6] @ singular_vectors) == pytest.approx(
        np.eye(6), abs=0.01
    )


def test_cooccurring_words_have_similar_embeddings(spark):
    texts = ["car automobile road", "rain drizzle cloud"] * 20
    term_vectors = fit_term_vectors(
        documents(spark, enumerate(texts)), hash_texts([]), rank=2
    )
    car, automobile, rain = embed_windows(
        hash_texts(["car", "automobile", "rain"]), term_vectors
    )[0]
    assert car @ automobile > 0.99 and abs(car @ rain) < 0.01


@pytest.mark.parametrize("block_bytes", [1 << 20, 6000])
def test_flags_copies_and_paraphrases_but_not_clean_texts(spark, block_bytes):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(15, 60)) for _ in range(25)] + [
        generate_text(rng, 8),
        generate_text(rng, 400),
        "Too short",
    ]
    answer = "forty two"
    benchmark = [
        (item_id, text, answer if item_id in (2, 3) else None)
        for item_id, text in enumerate(items)
    ]
    benchmark = spark.createDataFrame(
        [*benchmark, benchmark[0], (90, None, None), (91, "", answer)], ITEM_SCHEMA
    )

    def pad_with_filler(*passages: str, prefix_words: int = 100) -> str:
        return " ".join(
            [generate_text(rng, prefix_words), *passages, generate_text(rng, 37)]
        )

    cases = [
        (items[0], [0]),
        (pad_with_filler(items[1].upper().replace(" ", "!!\n")), [1]),
        (
            pad_with_filler(
                replace_every_nth_word(items[2], 3, rng), "Answer:", answer
            ),
            [2],
        ),
        (pad_with_filler(replace_every_nth_word(items[3], 3, rng)), []),
        (pad_with_filler(replace_every_nth_word(items[4], 6, rng)), [4]),
        (pad_with_filler(items[5], items[6], prefix_words=60_000), [6, 5]),
        (pad_with_filler(items[25]), [25]),
        (pad_with_filler(items[26]), [26]),
        (pad_with_filler(" ".join(reversed(items[7].split()))), []),
        (pad_with_filler(items[27], answer), []),
        *[
            (text, [])
            for text in [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 300) for _ in range(100)),
            ]
        ],
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    rows = collect_by_doc_id(find_leaks(docs, benchmark, block_bytes=block_bytes))
    leaked_ids = [
        [leak["item_id"] for leak in rows[doc_id]["leaks"]]
        for doc_id in range(len(cases))
    ]
    assert leaked_ids == [ids for _, ids in cases]
    assert rows[0]["leaks"] == [{"overlap": 1.0, "item_id": 0, "has_answer": True}]


def test_full_benchmark_block_detects_all_copies_and_nearly_all_paraphrases(spark):
    rng = random.Random(2)
    items = [generate_text(rng, rng.randint(6, 59)) for _ in range(27_500)]
    assert 0.85 * 2**23 < sum(len(item) + ROW_BYTES for item in items) <= 2**23
    short_ids = [
        item_id for item_id, item in enumerate(items) if len(item.split()) <= 20
    ][:100]
    long_ids = [
        item_id for item_id, item in enumerate(items) if len(item.split()) > 20
    ][:100]
    injected_texts = {item_id: items[item_id] for item_id in short_ids}
    injected_texts |= {
        item_id: replace_every_nth_word(items[item_id], 4, rng) for item_id in long_ids
    }
    rows = [
        (
            n,
            f"{generate_text(rng, rng.randint(16, 31))} {text} {generate_text(rng, 20)}",
        )
        for n, text in injected_texts.items()
    ]
    benchmark = spark.createDataFrame(
        pa.table({"item_id": range(len(items)), "text": items})
    )
    results = collect_by_doc_id(find_leaks(documents(spark, rows), benchmark))
    missed_ids = {
        doc_id
        for doc_id, row in results.items()
        if doc_id not in [leak["item_id"] for leak in row["leaks"]]
    }
    assert len(missed_ids & set(short_ids)) == 0 and len(missed_ids) <= 2


def test_cosine_threshold_depends_on_text_suffixes_but_not_partitioning(spark):
    rng = random.Random(4)
    items = [generate_text(rng, 40) for _ in range(300)]
    prefixes = [generate_text(rng, 600) for _ in range(10)]
    truncated_docs = documents(spark, enumerate(prefixes))
    full_docs = documents(
        spark,
        enumerate(f"{text} {generate_text(rng, 50_000, 'de')}" for text in prefixes),
    )
    block = pa.table(
        {"item_id": range(len(items)), "text": items, "answer": [""] * len(items)}
    )
    term_vectors = fit_term_vectors(full_docs, hash_texts(items), rank=16)

    def compute_threshold(docs):
        return _BenchmarkIndex(
            block, hash_texts(items), term_vectors, LeakRules(), docs
        )._threshold

    assert (
        compute_threshold(truncated_docs)
        != compute_threshold(full_docs)
        == compute_threshold(full_docs.repartition(3))
    )


def test_flags_partial_quotes_and_paraphrases_but_not_scattered_words(spark):
    rng = random.Random(3)
    short_item = generate_text(rng, 59).split()
    long_item = generate_text(rng, 400).split()
    cases = [
        (" ".join(short_item[:41]), [0]),
        (" ".join(long_item[:270]), [1]),
        *[(" ".join(long_item[start : start + 32]), [1]) for start in (104, 200, 363)],
        (replace_every_nth_word(" ".join(short_item), 3, rng), [0]),
        (" ".join(long_item[100:112]), []),
        (
            " ".join(f"{word} {generate_text(rng, 4, 'fi')}" for word in long_item[:32])
            + " "
            + " ".join(long_item[160:170]),
            [],
        ),
    ]
    texts = [
        f"{generate_text(rng, 50, 'de')} {text} {generate_text(rng, 50, 'de')}"
        for text, _ in cases
    ]
    benchmark = spark.createDataFrame(
        [(0, " ".join(short_item), None), (1, " ".join(long_item), None)], ITEM_SCHEMA
    )
    rows = collect_by_doc_id(find_leaks(documents(spark, enumerate(texts)), benchmark))
    leaked_ids = [
        [leak["item_id"] for leak in rows[doc_id]["leaks"]]
        for doc_id in range(len(cases))
    ]
    assert leaked_ids == [ids for _, ids in cases]
    assert rows[0]["leaks"] == [{"overlap": 41 / 59, "item_id": 0, "has_answer": False}]


@pytest.mark.parametrize("items", [[], [(1, None, None)]])
def test_empty_or_null_benchmark_drops_no_documents(spark, items):
    docs = documents(spark, [(1, "a b c"), (2, None)])
    assert (
        drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA)).count() == 2
    )


def test_flags_exactly_the_documents_quoting_the_benchmark_in_medium_dataset(
    spark, medium_tables
):
    def normalize(text: str) -> str:
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))

    items = [
        normalize(row["text"])
        for row in collect_records(
            jobs.read_corpus_table(spark, medium_tables, "benchmark")
        )
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in collect_records(jobs.read_documents(spark, medium_tables))
    }
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        expected
        and collect_by_doc_id(
            jobs.benchmark_leaks(spark, medium_tables).filter("contaminated")
        ).keys()
        == expected
    )
