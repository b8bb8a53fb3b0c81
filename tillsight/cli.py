"""Command-line interface to list queries, run a query or show a stored table."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException

from tillsight.catalog import Query, all_queries, writes_tables
from tillsight.session import build_session
from tillsight.sinks.stored import StoredTable, overwrite_table
from tillsight.sources.schemas import SchemaError


def _list_queries(arguments: argparse.Namespace) -> None:
    queries = arguments.queries
    width = max(map(len, queries))
    lines = (
        f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in queries.items()
    )
    sys.stdout.write("".join(lines))


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    query = arguments.queries[arguments.query]
    if writes_tables(query):
        result = query(spark, arguments.data_dir, arguments.output_dir)
    elif arguments.output_dir:
        result = overwrite_table(query(spark, arguments.data_dir), arguments.output_dir)
    else:
        result = query(spark, arguments.data_dir)
    result.show(arguments.rows, truncate=60)


def _show_table(arguments: argparse.Namespace) -> None:
    StoredTable(build_session(arguments.master), arguments.table).read().show(
        arguments.rows, truncate=60
    )


def _build_parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    parser = argparse.ArgumentParser(
        prog="tillsight", description="E-commerce and clickstream analytics on Spark."
    )
    parser.set_defaults(queries=queries)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser(
        "list", help="list the reports, models and jobs"
    ).set_defaults(handler=_list_queries)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a report, model or job"
    )
    run_parser.add_argument(
        "query", choices=queries, metavar="query", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "output_dir",
        nargs="?",
        help="folder to write to; give the same one again to resume or replace",
    )
    run_parser.set_defaults(handler=_run_query)

    show_parser = subparsers.add_parser(
        "show", parents=[common_parser], help="print the first rows of a stored table"
    )
    show_parser.add_argument("table", help="the table's folder")
    show_parser.set_defaults(handler=_show_table)
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> int:
    """Run a CLI command and return its exit code. ``queries`` defaults to the built-in catalog."""
    arguments = _build_parser(queries or all_queries()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    try:
        arguments.handler(arguments)
    except (SchemaError, FileNotFoundError, AnalysisException) as error:
        print(f"tillsight: {error}", file=sys.stderr)
        return 1
    return 0
