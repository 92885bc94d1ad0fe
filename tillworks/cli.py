"""The command line. Its exit status is 0 only if every table that the command writes was written."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tillworks import commands
from tillworks.jobs.outcomes import all_succeeded
from tillworks.plans.profit import REPORTS
from tillworks.queries import QUERIES
from tillworks.session import build_session
from tillworks.tables import BRONZE_TABLES, Table
from tillworks.warehouse import MissingTableError

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, in the active Spark session if there is one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "landing" in args and len(commands.resolve_landing(args)) < len(BRONZE_TABLES):
        parser.error("give --landing, or all of --products, --customers and --orders")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        outcomes = args.command(spark, args) or []
    except MissingTableError as error:
        log.error("%s", error)
        return 1
    for outcome in outcomes:
        print(outcome)
    return 0 if all_succeeded(outcomes) else 1


def build_parser() -> ArgumentParser:
    """The options of every command. A command's name and help text are those of its function."""
    parser = ArgumentParser(
        prog="tillworks", description="Retail sales warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable,
        *option_groups: Callable[[ArgumentParser], None],
        **details: object,
    ) -> ArgumentParser:
        options = choices.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **details,
        )
        options.set_defaults(command=command)
        for add_options in option_groups:
            add_options(options)
        return options

    add(commands.init, _warehouse)
    add(commands.bronze, _warehouse, _landing)
    add(commands.silver, _warehouse, _current_only)
    add(commands.gold, _warehouse)
    add(commands.run, _warehouse, _landing, _current_only)
    add(commands.backfill, _warehouse, _archive, _current_only)
    add(commands.report, _warehouse, _output).add_argument("name", choices=REPORTS)
    add(commands.sql, _warehouse, _output).add_argument("statement")
    add(commands.show, _warehouse, _make_table_option(commands.ALL_TABLES), _output)
    add(commands.refresh, _warehouse, _make_table_option(commands.REFRESHES), _archive)
    add(commands.update, _warehouse, _archive)
    add(commands.erase, _warehouse, _archive).add_argument(
        "--inactive-since",
        required=True,
        type=_moment,
        metavar="TIME",
        help="ISO time since which they did not order",
    )
    add(
        commands.stream, _warehouse, _make_table_option(commands.STREAMS), _archive
    ).add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running with a batch per interval, such as '5 minutes'",
    )
    add(
        commands.compact,
        _warehouse,
        _make_table_option(table for table in commands.ALL_TABLES if table.incremental),
    )
    add(commands.unused, _warehouse)
    add(
        commands.query,
        _archive,
        _output,
        epilog=commands.describe_queries(),
        formatter_class=RawDescriptionHelpFormatter,
    ).add_argument("name", choices=QUERIES, metavar="NAME")
    return parser


def _warehouse(options: ArgumentParser) -> None:
    options.add_argument("warehouse", help="root folder of the tables")
    options.add_argument(
        "--schema-prefix",
        default="",
        help="put before bronze, silver and gold in the catalog",
    )


def _landing(options: ArgumentParser) -> None:
    options.add_argument(
        "--landing",
        metavar="FOLDER",
        help="has the sub-folders products, customers and orders",
    )
    for table in BRONZE_TABLES:
        options.add_argument(
            f"--{table.name}",
            metavar="PATH",
            help="file, folder or pattern; an ending .csv, .xlsx, .json, .jsonl or .parquet names the format",
        )
    options.add_argument(
        "--landed-at",
        type=_moment,
        metavar="TIME",
        help="ISO time of the load; by default now",
    )


def _archive(options: ArgumentParser) -> None:
    options.add_argument(
        "--archive", required=True, metavar="FOLDER", help="holds the past deliveries"
    )


def _current_only(options: ArgumentParser) -> None:
    options.add_argument(
        "--current-only",
        action="store_true",
        help="count each line once, not once per version of its customer",
    )


def _output(options: ArgumentParser) -> None:
    options.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet to this new folder",
    )
    options.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print if there is no --output",
    )


def _make_table_option(tables: Iterable[Table]) -> Callable[[ArgumentParser], None]:
    by_name = {str(table): table for table in tables}

    def table(name: str) -> Table:
        if name not in by_name:
            raise ArgumentTypeError(f"choose from {', '.join(by_name)}")
        return by_name[name]

    def add_option(options: ArgumentParser) -> None:
        options.add_argument("table", type=table, help=", ".join(by_name))

    return add_option


def _moment(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names an offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
