"""Run a corpus job on a data directory and write the result under the job's name."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetgauge.llm import jobs
from fleetgauge.session import build_session
from fleetgauge.sources.files import write_files

JOBS = (
    jobs.benchmark_leaks,
    jobs.document_languages,
    jobs.document_secrets,
    jobs.language_model_scores,
    jobs.near_duplicates,
    jobs.nearest_embeddings,
    jobs.source_mix,
    jobs.texts_without_repeats,
    jobs.token_export,
    jobs.unigram_token_counts,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m fleetgauge.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, help="folder with the corpus tables as <name>.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result, and for token files under 'tokens'",
    )
    args = parser.parse_args(argv)
    job = jobs_by_name[args.job]
    spark = spark or build_session(f"fleetgauge {args.job}")
    job_kwargs = {"output": f"{args.output}/tokens"} if job is jobs.token_export else {}
    write_files(job(spark, args.data, **job_kwargs), f"{args.output}/{args.job}")


if __name__ == "__main__":
    main()
