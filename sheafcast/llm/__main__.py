"""CLI for the corpus jobs: ``python -m sheafcast.llm JOB DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sheafcast.llm import queries

JOBS = (
    queries.page_url_verdicts,
    queries.archived_pages,
    queries.page_main_texts,
    queries.document_toxicity,
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.spelling_variants,
    queries.document_token_counts,
    queries.document_alignments,
    queries.document_batches,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a data directory and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="sheafcast.llm", description="Training data for language models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument("output", help="a new folder for the result, as Parquet")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sheafcast {args.command}").getOrCreate()
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
