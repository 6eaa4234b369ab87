"""Apply a corpus operator to a folder of input tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.folders import write_parquet
from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = (
    queries.benchmark_contamination,
    queries.document_languages,
    queries.exact_copies,
    queries.leaked_secrets,
    queries.near_copies,
    queries.page_articles,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.toxicity_severity,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables as <table>.parquet"
        )
        subparser.add_argument("target", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    write_parquet(args.query(spark, args.data_dir), args.target, mode="errorifexists")


if __name__ == "__main__":
    main()
