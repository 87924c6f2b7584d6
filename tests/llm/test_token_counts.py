"""Compare token counts with the unigram model from the ``tokenizers`` library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from fleetgauge.llm import jobs
from fleetgauge.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    Segmenter,
    build_trie,
    count_tokens,
    read_pieces,
)
from fleetgauge.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    collect_records,
    words_of,
)


def test_trie_has_one_node_per_distinct_prefix():
    rng = random.Random(0)
    strings = ["".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(300)]
    trie = build_trie(pa.array(strings))
    prefixes = [""]
    for parent, code_point in zip(trie.parents[1:], trie.characters[1:]):
        prefixes.append(prefixes[parent] + chr(code_point))
    assert sorted(prefixes) == sorted(
        {string[:end] for string in strings for end in range(7)}
    )
    assert [prefixes[node] for node in trie.terminals] == strings


@pytest.mark.parametrize(
    ("word", "tokens", "log_probability"),
    [
        ("abc", 2, -3.0),
        ("ab", 1, -4.0),
        ("acc", 2, -3.0),
        ("a€", 4, -15.0),
        ("", 3, -14.0),
    ],
)
def test_segmenter_maximizes_probability_and_breaks_ties_by_fewest_tokens(
    word, tokens, log_probability
):
    pieces = {"▁a": -1.0, "▁ab": -4.0, "bc": -2.0, "c": -1.0, "cc": -2.0}
    (actual,) = Segmenter(pieces)(pa.array([f" {word}"])).to_pylist()
    assert actual == {"tokens": tokens, "log_probability": log_probability}


def test_token_counts_match_unigram_tokenizer(spark):
    rng = random.Random(1)
    pieces = read_pieces(get_tokenizer_path(jobs.COUNTING_VOCABULARY))
    fallback_pieces = [
        (name, min(pieces.values()))
        for name in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    reference_model = Unigram(
        [*fallback_pieces, *pieces.items()], unk_id=0, byte_fallback=True
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 300, lang) for lang in SYLLABLES),
        generate_text(rng, 20_000),
    ]
    rows = collect_by_doc_id(count_tokens(documents(spark, enumerate(texts)), pieces))
    for doc_id, words in enumerate(map(words_of, texts)):
        expected = sum(
            len(reference_model.tokenize(WORD_BOUNDARY_MARKER + word)) for word in words
        )
        assert (rows[doc_id]["n_words"], rows[doc_id]["n_tokens"]) == (
            len(words),
            expected,
        )


def test_job_token_total_is_close_to_sentencepiece(spark, small_tables):
    model = SentencePieceProcessor(
        model_file=get_tokenizer_path(jobs.COUNTING_VOCABULARY)
    )
    texts = [
        " ".join(words_of(row["text"]))
        for row in collect_records(jobs.read_documents(spark, small_tables))
    ]
    total_tokens = sum(
        row["n_tokens"]
        for row in collect_records(jobs.unigram_token_counts(spark, small_tables))
    )
    assert total_tokens == pytest.approx(
        sum(map(len, model.encode(texts, num_threads=1))), rel=0.05
    )
