"""Run one corpus query from the command line: ``python -m tillworks.llm QUERY --corpus FOLDER --output FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.llm import queries
from tillworks.session import build_session

QUERIES = (
    queries.document_quality,
    queries.document_licences,
    queries.document_near_duplicates,
    queries.document_repeats,
    queries.document_likelihoods,
    queries.document_mixture,
    queries.document_tokens,
    queries.embedding_neighbours,
    queries.embedding_inner_products,
    queries.formatted_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its full result to Parquet, reusing the active Spark session if there is one."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="tillworks.llm",
        description="Prepare a corpus for training language models.",
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument(
        "--corpus", required=True, metavar="FOLDER", help="holds the Parquet tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="write all rows to this new folder",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    queries_by_name[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
