"""Tests for every document job and pipeline stage on edge-case and empty tables, plus end-to-end pipeline tests."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetgauge.llm import jobs
from fleetgauge.llm.__main__ import main
from fleetgauge.workspace import materialize_step
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, collect_records

BENCHMARK_TEXT = generate_text(random.Random(0), 40)
RESULT_SCHEMAS = {
    jobs.benchmark_leaks: "contaminated:boolean,n_items:int,item_id:bigint,overlap:double,has_answer:boolean",
    jobs.language_model_scores: (
        "held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,score:double"
    ),
    jobs.token_export: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.document_secrets: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string,n_crf:bigint",
    jobs.document_languages: "held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    jobs.texts_without_repeats: "text:string,n_sentences:bigint,n_removed:bigint",
    jobs.unigram_token_counts: "n_words:bigint,n_tokens:bigint,log_probability:double",
    jobs.near_duplicates: "fingerprint:string,component_id:bigint",
    jobs.source_mix: "size:bigint,source_size:bigint,target:double,taken:bigint,first_position:double",
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "score rejected fingerprint leaks size position draws row count ids n_tokens secrets held_out _id _computed"


def write_corpus(spark, corpus_dir, docs) -> str:
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def make_edge_case_rows() -> list[tuple]:
    texts = [*EDGE_CASE_TEXTS, BENCHMARK_TEXT, generate_text(random.Random(1), 100_000)]
    rows = [
        (doc_id, text, [None, "en"][doc_id % 2], [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[4],
        rows[5],
        (None, None, None, None),
        (None, "no id", "en", "a"),
        (4, "same id", "de", "a"),
    ]


def gives_one_row_for_each_row(job, spark, tables):
    result = job(spark, tables)
    assert (
        result.schema.simpleString() == f"struct<doc_id:bigint,{RESULT_SCHEMAS[job]}>"
    )
    assert_same_rows(
        [(row["doc_id"],) for row in collect_records(result)],
        jobs.read_documents(spark, tables).select("doc_id"),
    )


def passes_rows_on_unchanged(stage, spark, tables):
    docs = jobs.read_corpus_table(spark, tables, "documents")
    result = stage(spark, docs, tables)
    input_rows = collect_records(docs)
    output_rows = collect_records(result)
    if stage is corpus_pipeline.export_tokens:
        assert len(output_rows) == len(input_rows)
    else:
        assert result.dtypes == docs.dtypes
        assert all(row in input_rows for row in output_rows) and bool(
            output_rows
        ) == bool(input_rows)


CHECKS = {
    **{
        job.__name__: partial(gives_one_row_for_each_row, job) for job in RESULT_SCHEMAS
    },
    **{
        name: partial(passes_rows_on_unchanged, stage)
        for name, stage in corpus_pipeline.STAGES
    },
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected checks in a thread pool, since query planning dominates runtime on tables this small."""
    conflicting_cols = [
        F.lit("clash").alias(name) for name in [*CONFLICTING_COLUMNS.split(), "a.b"]
    ]
    corpus_dirs = {
        kind: write_corpus(
            spark,
            tmp_path_factory.mktemp(kind),
            documents(spark, rows).select("*", *conflicting_cols),
        )
        for kind, rows in (("odd", make_edge_case_rows()), ("empty", []))
    }
    items = (
        item
        for item in request.session.items
        if item.function is test_odd_and_empty_tables
    )
    selected = [
        (item.callspec.params["kind"], item.callspec.params["name"]) for item in items
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (kind, name): pool.submit(CHECKS[name], spark, corpus_dirs[kind])
            for kind, name in selected
        }


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_odd_and_empty_tables(outcomes, kind, name):
    outcomes[kind, name].result()


def test_cli_writes_job_output(spark, tmp_path):
    tables = write_corpus(spark, tmp_path, documents(spark, [(1, "two words")]))
    main(
        ["unigram_token_counts", "--data", tables, "--output", f"{tmp_path}/out"], spark
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/unigram_token_counts").select(
            "doc_id", "n_tokens"
        ),
        [(1, 2)],
    )


def test_pipeline_filters_at_each_stage_and_exports_tokens_in_training_order(
    spark, tmp_path
):
    rng = random.Random(2)
    clean_rows = [
        (n, generate_text(rng, 80, lang), lang, "ab"[n % 3 > 0])
        for n, lang in enumerate(["en", "de"] * 30)
    ]
    bad_rows = [
        (100, generate_text(rng, 80, "ru"), None, "a"),
        (101, "12 34", "en", "a"),
        (102, clean_rows[0][1].upper(), "en", "a"),
        (103, f"{generate_text(rng, 50)} {BENCHMARK_TEXT}", "en", "b"),
    ]
    tables = write_corpus(spark, tmp_path, documents(spark, clean_rows + bad_rows))
    docs, remaining_bad_ids = jobs.read_documents(spark, tables), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize_step(stage(spark, docs, tables))
        ids = sorted(row["doc_id"] for row in collect_records(docs))
        assert ids[: len(clean_rows)] == list(range(len(clean_rows)))
        remaining_bad_ids.append(ids[len(clean_rows) :])
    assert remaining_bad_ids == [[102, 103], [103], []]

    training_order = [
        row["doc_id"]
        for row in collect_records(corpus_pipeline.mix_sources(spark, docs, tables))
    ]
    exported_rows = sorted(
        collect_records(corpus_pipeline.run(spark, tables)),
        key=lambda row: row["start"],
    )
    assert (
        [row["doc_id"] for row in exported_rows]
        == training_order
        != sorted(training_order)
    )


def test_decontamination_does_not_sample_corpus(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    docs = documents(
        spark,
        enumerate([BENCHMARK_TEXT, *(generate_text(rng, 20) for _ in range(1200))]),
    )
    tables = write_corpus(spark, tmp_path, docs)
    collected_texts = []
    to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        collected_texts.extend(
            table["text"].to_pylist() if "text" in table.column_names else []
        )
        return table

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    assert (
        dict(corpus_pipeline.STAGES)["decontamination"](spark, docs, tables).count()
        == 1200
    )
    assert collected_texts == [BENCHMARK_TEXT]
