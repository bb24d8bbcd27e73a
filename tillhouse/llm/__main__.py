"""Run one corpus operator with its standard settings on a folder of tables, and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.llm.preferences import SIDES, format_preferences
from tillhouse.session import create_session
from tillhouse.storage.scratch import scratch_scope

JOBS = {
    "extract": queries.page_texts,
    "urls": queries.url_verdicts,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.near_duplicates,
    "benchmark-overlap": queries.benchmark_overlap,
    "language-model": queries.language_model_scores,
    "tokens": queries.token_counts,
    "mix": queries.source_mix,
    "preferences": lambda spark, source_dir: format_preferences(
        *(queries.read_table(spark, source_dir, side) for side in SIDES)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    with scratch_scope(spark):
        JOBS[args.job](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
