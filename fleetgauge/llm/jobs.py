"""Jobs that run the corpus operators on a data directory with their production parameters.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet`` (item_id, text)
and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.curriculum import count_sources, mix_curriculum
from fleetgauge.llm.decontamination import find_leaks
from fleetgauge.llm.language import fit_languages, identify_languages
from fleetgauge.llm.neighbours import build_index, search, tune_pruning_ratio
from fleetgauge.llm.ngram_model import score_texts, train_ngram_model
from fleetgauge.llm.secret_scan import PATTERNS, TAGGED, fit_secret_tagger, scan_secrets
from fleetgauge.llm.sentence_spans import remove_repeated_spans
from fleetgauge.llm.simhash import find_near_duplicate_groups
from fleetgauge.llm.token_counts import count_tokens, read_pieces
from fleetgauge.llm.token_files import read_token_files, write_token_files
from fleetgauge.llm.tokenizing import get_tokenizer_path
from fleetgauge.sources.files import spread
from fleetgauge.workspace import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
# Mixture weights at the start and end of training, assigned to sources round-robin. Their means are 1, 2 and 3.
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (1.5, 4.5))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is divisible by ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % query_step == 0)
    return search(index, queries, k, tune_pruning_ratio(index, queries, k))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the closest matching benchmark item."""
    annotated = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    best_match = F.get("leaks", 0)
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["overlap"], F.lit(0.0)).alias("overlap"),
        F.coalesce(best_match["has_answer"], F.lit(False)).alias("has_answer"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fitted on an 80% training split."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 1
    model = train_ngram_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by pattern, a digest of pattern spans, and all spans including the tagger's."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    digest = F.sha2(
        format_spans(F.filter("secrets", lambda span: span.kind != TAGGED)), 256
    ).alias("base_sha256")
    return scan_secrets(docs, fit_secret_tagger(docs)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        digest,
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(TAGGED),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier ones in the corpus, and count the sentences removed per document."""
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document and the tokens a unigram tokenizer produces for them."""
    token_counts = count_tokens(
        read_documents(spark, data_dir),
        read_pieces(get_tokenizer_path(COUNTING_VOCABULARY)),
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "log_probability")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document and its first position in training."""
    first_epoch = build_standard_curriculum(read_documents(spark, data_dir)).filter(
        F.coalesce("epoch", F.lit(0)) == 0
    )
    sampled_words = (F.col("draws") * F.col("size")).alias("taken")
    first_position = F.col("position").alias("first_position")
    return first_epoch.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        first_position,
    )


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all documents as encoded token ids in ``doc_id`` order, then read them back and return checksums."""
    output = output or new_run_dir(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), output, get_tokenizer_path(TOKENIZER), END_ID
    )
    return read_token_digests(spark, output)


def build_standard_curriculum(docs: DataFrame) -> DataFrame:
    """Build a mix the size of ``docs``, with ``SCHEDULES`` assigned round-robin and at most three epochs per source."""
    schedules = dict(zip(count_sources(docs), itertools.cycle(SCHEDULES)))
    return mix_curriculum(docs, schedules, budget_share=1.0, max_epochs=3)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory, replacing each document's decoded ids with their CRC-32 checksum."""
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id as a string. Null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))
