"""Tests for source mixing: targets match hand-computed values and positions follow the schedules."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from fleetgauge.llm import jobs
from fleetgauge.llm.curriculum import (
    allocate_capped_shares,
    count_sources,
    mix_curriculum,
)
from tests.llm.corpus import collect_by_doc_id, documents, collect_records


def mixed(docs, schedules, **options) -> list[dict]:
    return collect_records(
        mix_curriculum(docs, schedules, **options).select(
            "*", "document.doc_id", "document.source"
        )
    )


@pytest.mark.parametrize(
    ("weights", "caps", "expected"),
    [
        ([1, 2, 3], [99, 99, 99], [10, 20, 30]),
        ([1, 2, 3], [99, 30, 6], [24, 30, 6]),
        ([1, 0, 3], [5, 99, 0], [5, 0, 0]),
    ],
)
def test_allocate_capped_shares_redistributes_excess(weights, caps, expected):
    assert allocate_capped_shares(
        np.array(weights), np.array(caps), 60
    ) == pytest.approx(expected)


def test_sources_follow_their_schedules_through_training(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        [
            (n, "w " * rng.randint(1, 9), None, ["fading", "rising"][n % 2])
            for n in range(3000)
        ],
    )
    schedules = {"fading": [1, 0], "rising": [0, 1]}
    sampled_rows = [
        row for row in mixed(docs, schedules, budget_share=1.5) if row["draws"]
    ]
    cumulative_words = list(itertools.accumulate(row["size"] for row in sampled_rows))
    assert all(
        a["position"] <= b["position"] for a, b in itertools.pairwise(sampled_rows)
    )
    assert all(
        abs(row["position"] - num_words) <= 10
        for row, num_words in zip(sampled_rows, cumulative_words)
    )
    for progress in (0.25, 0.5, 0.9):
        rising_words = sum(
            r["size"]
            for r in sampled_rows
            if r["source"] == "rising"
            and r["position"] <= progress * cumulative_words[-1]
        )
        assert rising_words == pytest.approx(
            cumulative_words[-1] * progress**2 / 2, abs=10
        )
    assert (
        mixed(docs.repartition(5), schedules, budget_share=1.5)[: len(sampled_rows)]
        == sampled_rows
    )


def test_source_is_not_sampled_while_its_weight_is_zero(spark):
    docs = documents(
        spark, [(doc_id, "w", None, "ab"[doc_id % 2]) for doc_id in range(200)]
    )
    positions = [
        row["position"]
        for row in mixed(docs, {"a": [1], "b": [0, 0, 4]})
        if row["source"] == "b"
    ]
    assert len(positions) == 100 and min(positions) > 50


def test_unsampled_rows_sort_last_and_duplicates_are_counted(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (2, None, None, None),
        (3, "c d", None, "unscheduled"),
    ]
    result = mixed(documents(spark, rows), {None: [1]}, budget_share=100)
    assert [row["epoch"] for row in result] == [0, 0, 1, 1, 2, 2, None, None]
    assert {(row["doc_id"], row["draws"], row["target"]) for row in result} == {
        (1, 3, 12),
        (2, 0, 12),
        (3, 0, 0),
    }


def test_invalid_schedule_raises(spark):
    with pytest.raises(ValueError, match="schedule"):
        mix_curriculum(documents(spark, [(1, "a", None, "x")]), {"x": [1, -1]})


def test_source_mix_assigns_weights_in_source_order_and_applies_caps(spark, tmp_path):
    source_sizes = {"B": 300, "a": 200, "é": 10, None: 90}
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 2)
    ]
    docs = documents(
        spark,
        [(doc_id, "two\twords", None, source) for doc_id, source in enumerate(sources)],
    )
    assert list(count_sources(docs)) == list(source_sizes)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_doc_id(jobs.source_mix(spark, str(tmp_path)))
    for source, target in {"B": 142.5, "a": 285, "é": 30, None: 142.5}.items():
        source_rows = [
            rows[doc_id] for doc_id, name in enumerate(sources) if name == source
        ]
        assert {(row["size"], row["source_size"]) for row in source_rows} == {
            (2, source_sizes[source])
        }
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=1.001
        )
        assert max(row["taken"] for row in source_rows) <= 6
