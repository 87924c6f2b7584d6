"""Convert raw documents into token files in training order, using the operators in :mod:`fleetgauge.llm`.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every stage
except the last returns its selected rows unmodified and preserves all columns, regardless of their names.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import jobs
from fleetgauge.llm.decontamination import drop_contaminated
from fleetgauge.llm.language import fit_languages, identify_languages
from fleetgauge.llm.simhash import drop_near_duplicates
from fleetgauge.llm.token_files import input_file_order, write_token_files
from fleetgauge.llm.tokenizing import get_tokenizer_path
from fleetgauge.session import build_session
from fleetgauge.workspace import materialize_step, new_run_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts that match no known language.

    Texts with no letters, including null and empty texts, are also dropped. A null ``lang`` only excludes a
    row from training. Duplicate rows are all kept or all dropped.
    """
    predictions_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), fit_languages(docs)
    )
    return predictions_df.filter(~F.col("rejected")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ID in each connected component of SimHash fingerprints.

    Null IDs sort last, duplicate rows are kept once, and all null and empty texts form a single component.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in the data directory.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each repeated as many times as the curriculum samples it.

    Null and empty texts are never sampled, a null source sorts last, and duplicate rows are separate documents.
    """
    return (
        jobs.build_standard_curriculum(docs)
        .filter(F.col("draws") > 0)
        .select("document.*")
    )


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files in the storage order of ``docs`` and return digests of their contents.

    A null or empty text is encoded as just the end-of-document token. Rows are not deduplicated.
    """
    output = output or new_run_dir(spark, "tokens")
    write_token_files(
        docs,
        output,
        get_tokenizer_path(jobs.TOKENIZER),
        jobs.END_ID,
        order=input_file_order(),
    )
    return jobs.read_token_digests(spark, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", export_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result. Write token files to ``output``."""
    docs = jobs.read_documents(spark, sf_dir)
    *preprocessing_stages, (_, export_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return export_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files in training order."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)
