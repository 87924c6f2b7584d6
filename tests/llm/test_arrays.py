"""Tests for the array helpers, checked against reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.documents import (
    annotate_texts,
    iter_slices,
    limit_arrow_batch_size,
    sum_over_texts,
)
from fleetgauge.llm.hashing import RangeHasher, xxh64
from fleetgauge.llm.packed_counts import sum_by_key, pack_counts, unpack_counts
from fleetgauge.llm.shared_array import SharedArray
from fleetgauge.llm.texts import (
    MemoizedStringFunction,
    find_words,
    fold_characters,
    normalize_whitespace,
)
from fleetgauge.session import configured
from tests.llm.corpus import documents, collect_records, words_of

texts = st.lists(st.text(st.sampled_from("aB é\t\n\x00😀 ")), max_size=6)


def test_xxh64_matches_xxhash_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    starts = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[start : 2 * start].tobytes(), 42)
        for start in starts
    ]
    assert xxh64(data, starts, 2 * starts).tolist() == expected


def test_range_hash_is_independent_of_offset():
    values = np.array([5, 6, 7, 9, 5, 6, 7, 6, 5], np.uint64)
    hashes = RangeHasher()(values, np.array([0, 4, 6]), np.array([3, 7, 9]))
    assert hashes[0] == hashes[1] != hashes[2]


@given(texts)
@settings(deadline=None, database=None)
def test_find_words_splits_on_ascii_whitespace(values):
    word_spans = find_words(pa.array(["skipped", *values])[1:])
    for data, starts, ends, offsets in (word_spans, normalize_whitespace(word_spans)):
        words = [data[start:end].tobytes().decode() for start, end in zip(starts, ends)]
        assert [words[a:b] for a, b in zip(offsets, offsets[1:])] == list(
            map(words_of, values)
        )


def test_fold_characters_lowercases_letters_and_zeroes_non_letters():
    code_points, offsets = fold_characters(
        pa.array(["İÉ-1", "😀Ω"]), np.strings.isalpha
    )
    assert "".join(map(chr, code_points)) == "\0ié\0\0\0\0\0ω\0"
    assert offsets.tolist() == [0, 6, 10]


def test_memoized_function_computes_each_string_once_until_cache_is_full():
    computed = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        computed.extend(strings.to_pylist())
        return pc.utf8_length(strings)

    memoized = MemoizedStringFunction(compute_lengths, max_bytes=40)
    for strings in (["a", "bb", "a"], ["bb", "c" * 50], ["a"], []):
        results, indices = memoized(pa.array(strings, pa.string()))
        assert results.take(indices).to_pylist() == list(map(len, strings))
    assert computed == ["a", "bb", "c" * 50, "a"]


def test_slices_cover_all_rows_and_are_bounded():
    values = pa.array(["x" * size for size in (0, 10, 5000, 0, 300, 300, 300, 300)])
    chunks = [values[row_slice].to_pylist() for row_slice in iter_slices(values, 1000)]
    assert sum(chunks, []) == values.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= 1000 for chunk in chunks)


def test_packed_counts_round_trip_with_sparse_and_dense_keys():
    rng = np.random.default_rng(0)
    keys = np.concatenate(
        [rng.integers(0, 2**64, 500, np.uint64), np.arange(300, dtype=np.uint64)]
    )
    keys, counts = sum_by_key(keys, rng.integers(-(2**50), 2**50, len(keys)))
    unpacked = unpack_counts(pa.table(pack_counts(0, keys, counts, 7)))
    assert np.array_equal(unpacked[0], keys) and np.array_equal(unpacked[1], counts)


def test_filter_on_annotated_column_does_not_evaluate_udf_twice(spark):
    annotated_df = annotate_texts(
        documents(spark, [(1, "abc"), (2, None)]),
        lambda values: [pc.utf8_length(values)],
        "lang long",
    )
    non_empty_df = annotated_df.filter("lang > 0")
    assert (
        non_empty_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    with configured(spark, {"spark.sql.execution.arrow.useLargeVarTypes": "true"}):
        assert collect_records(non_empty_df) == [
            {"doc_id": 1, "text": "abc", "source": None, "lang": 3}
        ]


def test_large_shared_array_is_zero_copy_on_workers(spark):
    arrays = [
        SharedArray(spark, np.array_split(np.arange(size), 3))
        for size in (0, 10, 100_000)
    ]

    def inspect_arrays(_texts: pa.Array) -> list[list]:
        return [
            [[int(array.values.sum()) for array in arrays]],
            [arrays[-1].values.flags.owndata],
        ]

    (row,) = collect_records(
        annotate_texts(
            documents(spark, [(1, "")]),
            inspect_arrays,
            "sums array<long>, is_copy boolean",
        )
    )
    assert (row["sums"], row["is_copy"]) == ([0, 45, 4_999_950_000], False)


def test_invalid_utf8_bytes_are_replaced(spark):
    def count_replacement_chars(total: np.ndarray, values: pa.Array) -> None:
        total += pc.sum(pc.count_substring(values, "�")).as_py()

    # Synthetic input that deliberately contains an invalid UTF-8 byte.
    assert sum_over_texts(
        spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text"),
        count_replacement_chars,
        (1,),
    ).tolist() == [1]


def test_limit_arrow_batch_size_bounds_batches_and_restores_session_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    original_conf = spark.conf.getAll
    long_texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(CAST(id % 10 AS STRING), 100000) AS text"
    )
    with limit_arrow_batch_size(spark):
        batches = collect_records(
            long_texts_df.mapInArrow(measure_batches, "rows long, bytes long")
        )
    assert sum(batch["rows"] for batch in batches) == 200
    assert max(batch["bytes"] for batch in batches) < 3_000_000
    assert spark.conf.getAll == original_conf
