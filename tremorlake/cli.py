"""Command-line interface. Exposes each command and named query as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tremorlake import commands
from tremorlake.plans import (
    accounts,
    alerts,
    catalog,
    maps,
    models,
    panels,
    regions,
    series,
    streams,
)
from tremorlake.session import build_session

COMMAND_MODULES = [
    commands,
    catalog,
    regions,
    panels,
    accounts,
    alerts,
    maps,
    series,
    models,
    streams,
]
_ARG_PARSERS = {date: date.fromisoformat, int: int, float: float}


def discover_commands(
    modules: Sequence[ModuleType] = COMMAND_MODULES,
) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by subcommand name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    required = parameter.default is inspect.Parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if get_origin(annotation) is Literal:
        return kwargs | {"choices": get_args(annotation)}
    return kwargs | {
        "type": _ARG_PARSERS.get((get_args(annotation) or [annotation])[0], str)
    }


def build_parser(
    program: str = "tremorlake",
    description: str = "Earthquake forecasts and alerts on Spark.",
    modules: Sequence[ModuleType] = COMMAND_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each public function in the given modules."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands(modules).items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        subparser.add_argument(
            "--save",
            help="a new folder for the result as Parquet; otherwise a preview is printed",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars((parser or build_parser()).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    result_df = function(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
