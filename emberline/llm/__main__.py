"""Run a corpus job on a folder of Parquet tables, and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from emberline.llm import jobs

JOBS = {
    "url-filter": jobs.url_filter,
    "html-extraction": jobs.html_extraction,
    "quality-classifier": jobs.quality_classifier,
    "exact-dedup": jobs.exact_dedup,
    "near-dedup": jobs.near_dedup,
    "substring-dedup": jobs.substring_dedup,
    "source-mixing": jobs.source_mixing,
    "bpe-round-trip": jobs.bpe_round_trip,
    "token-archive": jobs.token_archive,
    "neighbour-search": jobs.neighbour_search,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="python -m emberline.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="the folder of the tables")
    parser.add_argument(
        "--output",
        required=True,
        help="gets the table result/, and from token-archive also archive/",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"emberline {args.job}").getOrCreate()
    )
    options = (
        {"out_dir": f"{args.output}/archive"} if args.job == "token-archive" else {}
    )
    JOBS[args.job](spark, args.input, **options).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
