"""Command-line interface: one subcommand per job or query, with its parameters as options."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docketflow import jobs, models, plans, streaming
from docketflow.operators.settings import Settings
from docketflow.session import build_session
from docketflow.sources.http import HttpClient
from docketflow.sources.outputs import Snapshot, publish_snapshot
from docketflow.sources.poll_files import load_poll_files
from docketflow.sources.tables import has_table, table_path
from docketflow.streaming.batches import Pace

Command = Callable[..., DataFrame]

# Tables where jobs record skipped work, mapped to a description of their rows.
_INCOMPLETE_WORK_TABLES = {
    "skipped_accounts": "accounts left out for want of settings or secrets",
    "unarchived_files": "files or folders that could not be read",
}


def discover_commands() -> dict[str, Command]:
    """Find public functions that take a session and an input directory and return a DataFrame."""
    commands = {load_poll_files.__name__: load_poll_files}
    for package in (jobs, streaming, plans, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), _is_command
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    commands[name] = function
    return dict(sorted(commands.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result.

    If a job skips accounts or files, it completes the remaining work and exits with status 1.
    """
    args = _build_parser().parse_args(argv)
    spark = build_session()
    parameters = list(inspect.signature(args.command).parameters)[2:]
    kwargs = {name: _resolve_argument(spark, args, name) for name in parameters}
    report_names = _INCOMPLETE_WORK_TABLES if "out_dir" in parameters else ()
    reports = {
        name: Snapshot(spark, table_path(args.out_dir, name)) for name in report_names
    }
    previous_labels = {name: report.labels() for name, report in reports.items()}
    result_df = args.command(spark, args.input, **kwargs)
    if args.out_dir and "out_dir" not in parameters:
        result_df = publish_snapshot(
            result_df, table_path(args.out_dir, args.command.__name__)
        )
    result_df.show(args.show, truncate=40)
    for name, report in reports.items():
        if report.labels() != previous_labels[name] and (
            count := report.read().count()
        ):
            sys.exit(f"{_INCOMPLETE_WORK_TABLES[name]}: {count}; see {report.path}")


def _is_command(candidate: Any) -> bool:
    if not inspect.isfunction(candidate):
        return False
    signature = inspect.signature(candidate)
    types = [parameter.annotation for parameter in signature.parameters.values()]
    return types[:2] == [SparkSession, str] and signature.return_annotation is DataFrame


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "docketflow", description="Relay and analyse court feeds."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in discover_commands().items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    parameters = inspect.signature(command).parameters
    add = parser.add_argument
    add("--input", required=True, metavar="FOLDER", help="the folder to read")
    add(
        "--output",
        dest="out_dir",
        required="out_dir" in parameters,
        metavar="FOLDER",
        help="the folder to write tables to",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    for name, parameter in parameters.items():
        if isinstance(parameter.default, int | float | str):
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            add(flag, type=type(default), default=default, help="default: %(default)s")
    if "client" in parameters:
        hook_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
        add(
            "--transport",
            **hook_kwargs,
            help="a function that answers requests instead of the network",
        )
        add(
            "--secrets",
            **hook_kwargs,
            help="a function that finds secrets instead of the environment",
        )
        add(
            "--max-concurrency",
            type=int,
            default=HttpClient.max_concurrency,
            help="the most requests in flight at once (default: %(default)s)",
        )
    if "settings" in parameters:
        add(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a setting for the accounts that have none of their own",
        )
    if "pace" in parameters:
        add(
            "--interval",
            help="keep running, with a micro-batch this often, such as '5 minutes'",
        )
        add("--batch-bytes", type=int, help="limit the input of one micro-batch")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: str
) -> Any:
    """Resolve the value of a command parameter from the parsed CLI arguments."""
    if parameter == "client":
        hooks = {"transport": args.transport, "secrets": args.secrets}
        overrides = {name: function for name, function in hooks.items() if function}
        return HttpClient(max_concurrency=args.max_concurrency, **overrides)
    if parameter == "settings":
        if has_table(spark, args.input, "accounts"):
            return Settings.read(spark, args.input, dict(args.set))
        return Settings(shared=dict(args.set))
    if parameter == "pace":
        return Pace(args.batch_bytes, args.interval)
    return getattr(args, parameter)
