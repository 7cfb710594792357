"""CLI for running the full warehouse pipeline, one of its four phases, or a single query."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlens.jobs import warehouse
from orderlens.jobs.ingest import EXPORT_FILES, RAW_NAMESPACE, ingest_raw
from orderlens.jobs.models import Models, analytics_namespace, materialize_models
from orderlens.jobs.quality import summarize_models
from orderlens.plans.catalog import QUERIES
from orderlens.session import apply_defaults
from orderlens.sources.raw import RawTables
from orderlens.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the quality gate command fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    return options.command(options) or 0


def _run(options: argparse.Namespace) -> None:
    """Run all phases, from the CSV exports to the headline figures."""
    summary_df = warehouse.run_warehouse(
        _spark(), options.exports, options.warehouse, _files(options)
    )
    summary_df.show(vertical=True, truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    """Load the CSV exports into the raw layer."""
    ingest_raw(_spark(), options.exports, options.warehouse, files=_files(options))


def _models(options: argparse.Namespace) -> None:
    """Rebuild the six models from the raw layer."""
    analytics = analytics_namespace(_spark(), options.warehouse)
    summarize_models(materialize_models(_raw(options), analytics)).show(truncate=False)


def _gate(options: argparse.Namespace) -> int:
    """Check the stored models; exit with 1 if any check fails."""
    gate_result = warehouse.check_models(
        _spark(), _raw(options), _load_models(options), options.warehouse
    )
    gate_result.checks.orderBy("status", "check_name").show(100, truncate=False)
    return 0 if gate_result.passed else 1


def _studies(options: argparse.Namespace) -> None:
    """Run the four studies on the stored models."""
    warehouse.run_studies(
        _spark(), _raw(options), _load_models(options), options.warehouse
    )


def _query(options: argparse.Namespace) -> None:
    """Run one ready-made query on a folder of raw tables."""
    query = QUERIES[options.name]
    if options.target is None:
        result_df = query(_spark(), options.data)
    elif "target" in inspect.signature(query).parameters:
        result_df = query(_spark(), options.data, target=options.target)
    else:
        raise SystemExit(f"{options.name} stores no tables of its own; use --output")
    if options.output is None:
        result_df.show(options.rows, truncate=False)
    else:
        write_table(result_df, options.output, options.if_exists)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")


def _spark() -> SparkSession:
    return apply_defaults(SparkSession.builder.appName("orderlens").getOrCreate())


def _raw(options: argparse.Namespace) -> RawTables:
    return RawTables.in_folder(_spark(), f"{options.warehouse}/{RAW_NAMESPACE}")


def _load_models(options: argparse.Namespace) -> Models:
    return Models.read(analytics_namespace(_spark(), options.warehouse))


def _files(options: argparse.Namespace) -> dict[str, str]:
    return EXPORT_FILES | dict(options.file)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlens", description="Marketplace order analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parsers = {}
    for command in (_run, _ingest, _models, _gate, _studies, _query, _list):
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        parsers[command] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        parsers[command].set_defaults(command=command)

    for command in (_run, _ingest, _models, _gate, _studies):
        parsers[command].add_argument(
            "--warehouse", required=True, help="folder of all tables"
        )
    for command in (_run, _ingest):
        parsers[command].add_argument(
            "--exports", required=True, help="folder of the CSV files"
        )
        parsers[command].add_argument(
            "--file",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "FILE"),
            help="the export of a table, if it is not TABLE.csv",
        )

    query_parser = parsers[_query]
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    query_parser.add_argument(
        "--target", help="folder for the tables that the query itself stores"
    )
    query_parser.add_argument(
        "--output", help="write the result here as Parquet, and don't show it"
    )
    query_parser.add_argument(
        "--if-exists", choices=("fail", "append", "replace"), default="fail"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser
