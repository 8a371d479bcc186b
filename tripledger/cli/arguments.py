"""Command-line argument parsing. Each option maps to the keyword argument of the same name in ``commands``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from tripledger.cli import commands
from tripledger.queries.catalog import QUERIES
from tripledger.schema import TABLES
from tripledger.sources.files import FORMATS


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="tripledger",
        description="Travel-booking loads, loyalty rules and reports on Spark.",
    )
    _add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_job(command: Callable) -> ArgumentParser:
        job_parser = _add_subcommand(
            subparsers, command.__name__.replace("_", "-"), command
        )
        job_parser.add_argument("warehouse", help="the warehouse folder")
        job_parser.set_defaults(command=command)
        return job_parser

    _add_loading_jobs(add_job)
    _add_periodic_jobs(add_job)
    _add_inspection_commands(add_job)
    _add_queries(_add_subcommand(subparsers, "query", commands.query))
    return parser


def _add_loading_jobs(add_job: Callable[[Callable], ArgumentParser]) -> None:
    add_job(commands.init).add_argument(
        "--adopt", metavar="DATA", help="start from this folder's Parquet tables"
    )
    for command in (
        commands.build,
        commands.reset,
        commands.update,
        commands.upsert_clients,
        commands.merge_revenue,
    ):
        _add_data_folder(add_job(command))

    load = add_job(commands.load)
    replay = add_job(commands.replay)
    for job_parser in (load, replay):
        _add_data_folder(job_parser)
        job_parser.add_argument(
            "--label",
            help="a load with this label runs only once (default: the data folder)",
        )
    load.add_argument(
        "--in-arrival-order",
        action="store_true",
        help="go by seq instead of loading parents first",
    )
    add_job(commands.retry)

    script = add_job(commands.run_script)
    script.add_argument("script", help="a script file, or a folder of them")
    _add_key_value_option(
        script,
        "--table-name",
        "NAME=TABLE",
        "another name that the scripts use for a table",
    )
    script.add_argument(
        "--label", help="a script with this label runs only once (default: its path)"
    )
    _add_as_of(script)

    stream = add_job(commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "inboxes",
        help="the folder with a subfolder of deliveries for each feed that the job reads",
    )
    stream.add_argument(
        "--interval",
        help="keep running at this pace, such as '1 minute' (default: catch up and stop)",
    )
    stream.add_argument(
        "--settle-every",
        type=int,
        default=1,
        metavar="N",
        help="credit or move every N batches",
    )
    _add_as_of(stream)
    add_job(commands.settle)
    add_job(commands.end_waits)


def _add_periodic_jobs(add_job: Callable[[Callable], ArgumentParser]) -> None:
    _add_as_of(add_job(commands.refresh_tiers))
    _add_data_folder(add_job(commands.tier_history))
    add_job(commands.backfill_loyalty)
    add_job(commands.summarise_revenue)
    add_job(commands.publish).add_argument(
        "output", help="the warehouse folder for the reports"
    )
    close = add_job(commands.close_period)
    _add_data_folder(close)
    close.add_argument("output", help="the warehouse folder for the reports")
    close.add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        metavar="DATE",
        help="the period's last day",
    )
    _add_data_folder(add_job(commands.export))
    add_job(commands.archive).add_argument(
        "--before", type=datetime.fromisoformat, required=True, metavar="DATE"
    )
    add_job(commands.purge).add_argument(
        "tables", nargs="+", choices=TABLES, metavar="TABLE"
    )
    compact = add_job(commands.compact)
    compact.add_argument("tables", nargs="+", metavar="TABLE")
    layout_group = compact.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--buckets",
        type=int,
        metavar="N",
        help="hash the key into N buckets, for large loads",
    )
    layout_group.add_argument(
        "--trip-bands",
        type=int,
        metavar="N",
        help="cluster bookings into N ranges of trips",
    )
    add_job(commands.teardown)


def _add_inspection_commands(add_job: Callable[[Callable], ArgumentParser]) -> None:
    for command in (commands.audit, commands.history, commands.unused_folders):
        add_job(command)
    reconcile = add_job(commands.reconcile)
    reconcile.add_argument("other", help="the warehouse to compare it with")
    reconcile.add_argument("output", help="the warehouse folder for the differences")
    sql = add_job(commands.sql)
    sql.add_argument("statement", help="a query in Spark SQL")
    sql.add_argument(
        "--version", type=int, help="read an earlier state of the warehouse"
    )
    _add_output(sql)


def _add_queries(parser: ArgumentParser) -> None:
    """Add one subcommand per query, with options derived from the query function's signature."""
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, function in QUERIES.items():
        query_parser = _add_subcommand(subparsers, name, function)
        query_parser.add_argument(
            "data", help="the data folder, or a warehouse if the query reads no feed"
        )
        _, _, *parameters = inspect.signature(
            function, eval_str=True
        ).parameters.values()
        for parameter in parameters:
            _add_parameter(query_parser, parameter)
        _add_output(query_parser)
        query_parser.set_defaults(command=commands.query, name=name)


def _add_parameter(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    origin_type = get_origin(parameter.annotation)
    value_type = parameter.annotation
    if origin_type in (Sequence, UnionType):
        value_type = get_args(parameter.annotation)[0]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=value_type.fromisoformat if value_type in (date, datetime) else value_type,
        nargs="*" if origin_type is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def _add_subcommand(subparsers, name: str, function: Callable) -> ArgumentParser:
    description = inspect.getdoc(function)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _add_data_folder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "data", help="the data folder, which has <name>.<format> for each table or feed"
    )
    parser.add_argument(
        "--format", dest="file_format", choices=FORMATS, default="parquet"
    )


def _add_as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        metavar="DATE",
        help="whose year earns the tiers",
    )


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write all rows to this new folder instead of printing the first ones",
    )
    parser.add_argument("--output-format", choices=FORMATS, default="parquet")


def _add_key_value_option(
    parser: ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def parse_pair(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}, not {text!r}")
        return key, value

    parser.add_argument(
        flag,
        type=parse_pair,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text}; repeatable",
    )
