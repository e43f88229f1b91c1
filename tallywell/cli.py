"""CLI that exposes each analysis and recurring job as a command, with its parameters as options."""

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tallywell import adhoc, upkeep
from tallywell.plans import (
    bank,
    books,
    catering,
    experiments,
    flats,
    games,
    marketing,
    news,
    product,
    ventures,
)
from tallywell.session import build_session
from tallywell.sources.csv_files import export_csv
from tallywell.sources.results import publish

ANALYSIS_MODULES = (
    marketing,
    product,
    experiments,
    games,
    catering,
    flats,
    bank,
    news,
    books,
    ventures,
)

COMMAND_MODULES = (*ANALYSIS_MODULES, upkeep, adhoc)

Command = Callable[..., DataFrame]


def get_commands(module: types.ModuleType) -> dict[str, Command]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_parameters(command: Command) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters.values())[1:]


def _properties_in(path: str) -> dict[str, str]:
    """Read a ``key=value`` properties file. Using a file keeps passwords off the command line."""
    entries = (
        line.partition("=")
        for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return {
        key.strip(): value.strip()
        for key, sep, value in entries
        if sep and key[:1] != "#"
    }


def _add_argument(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    kwargs = {}
    if typing.get_origin(hint) in (tuple, Sequence):
        kwargs["nargs"] = "+"
    element_type = next(iter(typing.get_args(hint)), hint)
    kwargs["type"] = date.fromisoformat if element_type is date else element_type
    if typing.get_origin(element_type) is Mapping:
        kwargs.update(type=_properties_in, metavar="FILE")
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _add_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    """Add one argument per parameter, expanding dataclass defaults into one option per field."""
    for parameter in _get_parameters(command):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                default = getattr(parameter.default, field.name)
                _add_argument(parser, field.name, field.type, default)
        else:
            _add_argument(
                parser, parameter.name, parameter.annotation, parameter.default
            )
    parser.add_argument(
        "--save", metavar="PATH", help="store the result as a table here"
    )
    parser.add_argument(
        "--export", metavar="PATH", help="export the result as CSV here"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def _value(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(args, parameter.name)
    names = [field.name for field in dataclasses.fields(parameter.default)]
    return dataclasses.replace(
        parameter.default, **{name: getattr(args, name) for name in names}
    )


def build_parser(
    modules: Sequence[types.ModuleType] = COMMAND_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser for all commands defined in the given modules."""
    parser = argparse.ArgumentParser(prog="tallywell", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in modules:
        for name, command in get_commands(module).items():
            doc = inspect.getdoc(command)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.set_defaults(command=command)
            _add_arguments(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = COMMAND_MODULES,
) -> None:
    """Run a command, optionally save or export its result, and show the first rows."""
    args = build_parser(modules).parse_args(argv)
    kwargs = {
        param.name: _value(param, args) for param in _get_parameters(args.command)
    }
    result_df = args.command(
        build_session(f"tallywell {args.command.__name__}"), **kwargs
    )
    if args.save:
        result_df = publish(result_df, args.save)
    if args.export:
        export_csv(result_df, args.export)
    if args.show:
        result_df.show(args.show, truncate=40)
