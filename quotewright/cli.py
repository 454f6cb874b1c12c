"""Command-line interface: one subcommand per job and service, with its parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from quotewright.plans import (
    alerts,
    archive,
    indicators,
    market,
    messaging,
    models,
    quality,
    replays,
)
from quotewright.session import build_session
from quotewright.streaming import ingest, matching, monitoring, notifications, quotes

_JOB_MODULES = (
    messaging,
    archive,
    indicators,
    market,
    alerts,
    quality,
    models,
    replays,
)
_SERVICE_MODULES = (ingest, quotes, matching, notifications, monitoring)


def discover_commands() -> dict[str, Callable]:
    """Return the public functions of the job and service modules. Each takes the SparkSession first."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_SERVICE_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotewright", description="Run a job or service on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder, not the screen",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in (jobs or discover_commands()).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_cli_parameters(function):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected command from `jobs`, which defaults to `discover_commands()`."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quotewright").setLevel(logging.INFO)

    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    function = (jobs or discover_commands())[args.command]
    try:
        result = function(
            spark,
            **{
                option.name: getattr(args, option.name)
                for option in _get_cli_parameters(function)
            },
        )
    except ValueError as error:
        parser.exit(2, f"{parser.prog} {args.command}: error: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=40)


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type, kwargs = parameter.annotation, {}
    if get_origin(arg_type) is UnionType:
        arg_type = get_args(arg_type)[0]
    if get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = get_args(arg_type)[0], "+"
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = date.fromisoformat if arg_type is date else arg_type
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    help_text = None if parameter.default is None else "default: %(default)s"
    return {**kwargs, "default": parameter.default, "help": help_text}
