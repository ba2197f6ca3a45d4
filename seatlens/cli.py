"""Command-line interface for loading inputs and running the audit or a built-in query."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from seatlens.catalog import get_all_queries, run_query
from seatlens.plans import audit
from seatlens.plans.ingest import load_inputs
from seatlens.rules import CONFIG_FIELDS, WasteRules
from seatlens.session import build_session
from seatlens.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seatlens").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "seatlens", description="Find wasted software seats."
    )
    subparsers = parser.add_subparsers(required=True)
    rules_help = (
        f"Rules are read from these environment variables: {', '.join(CONFIG_FIELDS)}."
    )
    csv_help = "folder with the four inputs, each as NAME.csv"

    store_parent = argparse.ArgumentParser(add_help=False)
    store_parent.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    load_parent = argparse.ArgumentParser(add_help=False, parents=[store_parent])
    load_parent.add_argument(
        "--buckets", type=int, help="parts of each table in a new store"
    )
    load_parent.add_argument(
        "--database", help="database in which to save the dashboard's views"
    )
    load_parent.add_argument(
        "--lenient-counts", action="store_true", help="read 3.7 as 3, n/a as 0"
    )
    load_parent.add_argument(
        "--one-line-records",
        action="store_true",
        help="split large files among tasks; fails if a value holds a line break",
    )

    load_parser = subparsers.add_parser(
        "load", parents=[load_parent], help="load the CSV inputs"
    )
    load_parser.add_argument("--csv", required=True, help=csv_help)
    load_parser.set_defaults(command=_run_load_command)

    audit_parser = subparsers.add_parser(
        "audit",
        parents=[load_parent],
        help="load the CSV inputs, audit them and publish the reports",
        epilog=rules_help,
    )
    audit_parser.add_argument(
        "--reports", required=True, help="folder in which to publish the reports"
    )
    mode_group = audit_parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--csv", help=csv_help)
    mode_group.add_argument(
        "--analysis-only", action="store_true", help="audit what is already stored"
    )
    audit_parser.set_defaults(command=_run_audit_command)

    compact_parser = subparsers.add_parser(
        "compact", parents=[store_parent], help="fold upserts into the tables"
    )
    compact_parser.set_defaults(command=_run_compact_command)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query", epilog=rules_help
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see 'seatlens list'"
    )
    query_parser.add_argument(
        "data_dir", help="a loaded store, or a folder of NAME.parquet tables"
    )
    query_parser.add_argument(
        "options", nargs="*", metavar="OPTION=VALUE", help="the query's own options"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    query_parser.set_defaults(command=_run_query_command, fail=query_parser.error)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_run_list_command
    )
    return parser


def _run_load_command(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.store, arguments.buckets)
    load_inputs(store, arguments.csv, **_get_load_options(arguments)).show(
        truncate=False
    )


def _run_audit_command(arguments: argparse.Namespace) -> None:
    rules = WasteRules.from_settings(os.environ)
    store = Store(build_session(), arguments.store, arguments.buckets)
    summary_df = audit.run(
        store, arguments.reports, arguments.csv, rules, **_get_load_options(arguments)
    )
    summary_df.show(truncate=False)


def _get_load_options(arguments: argparse.Namespace) -> dict[str, bool | str | None]:
    names = ("lenient_counts", "one_line_records", "database")
    return {name: getattr(arguments, name) for name in names}


def _run_compact_command(arguments: argparse.Namespace) -> None:
    print(
        "compacted:",
        ", ".join(Store(build_session(), arguments.store).compact()) or "nothing",
    )


def _run_query_command(arguments: argparse.Namespace) -> None:
    query = get_all_queries()[arguments.name]
    parsers = _get_option_parsers(query)
    try:
        pairs = (option.split("=", 1) for option in arguments.options)
        options = {name: parsers[name](raw_value) for name, raw_value in pairs}
    except (KeyError, ValueError) as error:
        valid_options = ", ".join(parsers) or "none"
        arguments.fail(f"bad option ({error}); {arguments.name} takes: {valid_options}")
    result_df = run_query(
        build_session(), arguments.name, arguments.data_dir, os.environ, **options
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _run_list_command(_arguments: argparse.Namespace) -> None:
    for name, query in sorted(get_all_queries().items()):
        options = "".join(f" [{option}=]" for option in _get_option_parsers(query))
        print(f"{name}{options}\n    {inspect.getdoc(query).splitlines()[0]}")


def _get_option_parsers(query: Callable) -> dict[str, Callable[[str], object]]:
    """Return a string parser for each optional query parameter of a supported type."""
    parsers_by_type = {int: int, float: float, str: str, date: date.fromisoformat}
    parsers_by_type |= {
        param_type | None: parse for param_type, parse in parsers_by_type.items()
    }
    return {
        name: parsers_by_type[parameter.annotation]
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in parsers_by_type
    }
