"""Check Huffman codes against a brute-force search and verify that token files round-trip exactly."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fleetgauge.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from fleetgauge.llm.token_files import read_token_files, write_token_files
from fleetgauge.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, collect_records

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [7, 7, 7, 7, 7], [1000, 1, 30, 2, 500, 9], [4, 9]]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    min_cost = (candidates @ counts)[(0.5**candidates).sum(axis=1) <= 1].min()
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert (
        lengths @ np.array(counts) == min_cost
        and lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
    )


def test_code_lengths_skip_unused_ids_and_reject_insufficient_bits():
    assert compute_code_lengths(np.array([0, 5, 0]), 4).tolist() == [0, 1, 0]
    assert compute_code_lengths(np.zeros(3, np.int64), 4).tolist() == [0, 0, 0]
    with pytest.raises(ValueError, match="codes of 2 bits"):
        compute_code_lengths(np.ones(5, np.int64), 2)


def test_huffman_code_is_canonical():
    code = CanonicalHuffmanCode(np.array([3, 1, 3, 2], np.uint8), block_tokens=3)
    (data, _), (checkpoints, _) = code.encode(np.array([0, 1, 2, 3]), np.array([0, 4]))
    assert "".join(map(str, np.unpackbits(data))) == "".join(
        ["110", "0", "111", "10", "0000000"]
    )
    assert checkpoints.tolist() == [0, 7]


def test_block_decodes_independently_from_its_checkpoint():
    code = CanonicalHuffmanCode(
        compute_code_lengths(2 ** np.arange(40), 25), block_tokens=16
    )
    ids = np.random.default_rng(0).integers(0, 40, 1000)
    offsets = np.array([0, 700, 700, 716, 1000])
    (data, byte_offsets), (checkpoints, _) = code.encode(ids, offsets)
    assert code.lengths.max() == 25
    assert np.array_equal(
        code.decode(data, byte_offsets, checkpoints, np.diff(offsets)), ids
    )
    start_byte, start_bit = divmod(checkpoints[9], 8)
    assert np.array_equal(
        code.decode_blocks(data[start_byte:], np.array([start_bit]), np.array([16])),
        ids[144:160],
    )


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    encoder = TextEncoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *" \n\t\r\x0b\x1c.,'!1aZéà漢 \u0085    　",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=25).map("".join), max_size=4
        )
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_ids_match(texts):
        ids, offsets = encoder(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected

    assert_ids_match()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_in_document_order(spark, tmp_path, end_id):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 60, lang) for lang in ("en", "ru") * 20),
    ]
    rows = [(-7, "twice"), (-7, "twice"), *enumerate(texts), (None, "no id")]
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    docs_df = documents(spark, rng.sample(rows, len(rows)))
    write_token_files(
        docs_df,
        path,
        get_tokenizer_path(BYTE_BPE_FILE),
        end_id,
        block_tokens=32,
        part_tokens=15_000,
    )

    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids": ids.tobytes(),
            }
        )
        start += len(ids)
    assert (
        sorted(
            collect_records(read_token_files(spark, path)), key=lambda row: row["start"]
        )
        == expected
    )
    assert spark.read.parquet(f"{path}/parts").count() > 3


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "documents").mkdir()
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(
            documents(spark, [(1, "a")]),
            str(tmp_path),
            get_tokenizer_path(BYTE_BPE_FILE),
            2,
        )
