"""Command-line interface for running jobs, querying a warehouse with SQL, and maintaining its tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.jobs import FAILURE_CONDITIONS, JOBS
from ledgerstar.plans import upkeep
from ledgerstar.plans.reports.deploy import deploy_sql
from ledgerstar.plans.reports.procedures import sql
from ledgerstar.scratch import materialize, scratch_scope
from ledgerstar.session import build_session

COMMANDS = {
    **JOBS,
    "sql": sql,
    "deploy_sql": deploy_sql,
    "list_tables": upkeep.list_tables,
    "rewrite_table": upkeep.rewrite_table,
    "unused_folders": upkeep.unused_folders,
}

_HELP = {
    "source": "a folder of extracts or delivered files, a source map (.json) or, for a report, a warehouse",
    "warehouse": "the warehouse's folder",
    "every": "keep running, with a batch at this interval, such as '1 minute'; otherwise stop when caught up",
    "landing": "the folder in which CSV files land; default: the source's csv_landing",
    "database": "the JDBC address of an existing database; without it the rows are only staged",
    "query": "a statement over the tables and the reports DailyTransaction and BalancePerCustomer",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load was rejected or a check failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(args.master)
    command = COMMANDS[args.command]
    with scratch_scope(spark):
        result_df = command(
            spark,
            **{
                parameter.name: getattr(args, parameter.name)
                for parameter in _get_command_parameters(command)
            },
        )
        failed = False
        if command in FAILURE_CONDITIONS:
            result_df = materialize(result_df, "result")
            failed = not result_df.filter(FAILURE_CONDITIONS[command]).isEmpty()
        if args.output:
            result_df.write.format(args.format).option("header", "true").save(
                args.output
            )
        else:
            result_df.show(args.show, truncate=False)
    return int(failed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command).replace("``", "")
        summary = description.partition("\n\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_command_parameters(command):
            _add_parameter(subparser, parameter)
        common = subparser.add_argument_group("common options")
        common.add_argument(
            "--output",
            help="write the whole result to this new folder instead of printing it",
        )
        common.add_argument(
            "--format",
            default="parquet",
            help="the output's file format (default: parquet)",
        )
        common.add_argument(
            "--show", type=int, default=50, help="how many rows to print (default: 50)"
        )
        common.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
    return parser


def _get_command_parameters(
    command: Callable[[SparkSession], DataFrame],
) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    help_text = _HELP.get(
        name, None if default is parameter.empty else f"default: {default}"
    )
    if name == "warehouse":
        parser.add_argument(flag, required=True, help=help_text)
    elif default is parameter.empty:
        parser.add_argument(name, help=help_text)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=int if isinstance(default, int) else str,
            default=default,
            help=help_text,
        )
