"""Command-line interface: `python -m termcast.llm JOB --data DIR --output DIR`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from termcast.llm import queries
from termcast.runtime import build_session
from termcast.sources.scratch import scratch_scope

JOBS = (
    queries.secret_findings,
    queries.piece_round_trip,
    queries.warc_round_trip,
    queries.toxicity_scores,
    queries.similar_documents,
    queries.source_mixture,
    queries.interleaved_shards,
    queries.language_model_scores,
    queries.document_fingerprints,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="termcast.llm", description="Run one corpus job on Spark."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of input tables, each called NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--master", help="the Spark master, when not running under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        jobs_by_name[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
