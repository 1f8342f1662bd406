"""CLI exposing every function in ``plans`` that takes a SparkSession and returns a DataFrame.

Each command is named after its function, and the function's parameters become its options.
Dataclass parameters expand to one option per field.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import re
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from enum import Enum
from types import ModuleType, UnionType
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame

from clickweir import plans
from clickweir.functions.time import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from clickweir.settings import session_builder
from clickweir.sources.streams import KafkaTopic, ParquetFolder, Source, TextFolder
from clickweir.streaming.options import FOREVER

CommandRegistry = dict[str, Callable[..., DataFrame]]

_DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """A whole number with the unit ``ms``, ``s``, ``m``, ``h`` or ``d``; or ``forever``."""
    if text == "forever":
        return FOREVER
    if not (match := re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)):
        raise ValueError(f"not a duration: {text!r}")
    return int(match[1]) * _DURATION_UNITS[match[2]]


def source(text: str) -> Source:
    """``kafka://SERVERS/TOPIC``, ``text:FOLDER`` or a Parquet folder, with ``?name=value&...``."""
    location, _, query = text.partition("?")
    settings: dict = dict(parse_qsl(query))
    if "batch_limit" in settings:
        settings["batch_limit"] = int(settings["batch_limit"])
    if location.startswith("kafka://"):
        servers, topic = location.removeprefix("kafka://").split("/")
        topic_fields = ("group", "starting_offsets", "batch_limit")
        topic_kwargs = {
            name: settings.pop(name) for name in topic_fields if name in settings
        }
        return KafkaTopic(servers, topic, **topic_kwargs, settings=settings)
    if location.startswith("text:"):
        return TextFolder(location.removeprefix("text:"), **settings)
    return ParquetFolder(location, **settings)


_CONVERTERS = {timedelta: duration, date: date.fromisoformat, Source: source}
_METAVARS = {
    timedelta: "DURATION",
    date: "YYYY-MM-DD",
    Source: "SOURCE",
    int: "N",
    str: "TEXT",
}


def discover_commands(module: ModuleType) -> CommandRegistry:
    """Return a module's runnable functions, keyed by command name."""
    commands = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        annotations = function.__annotations__
        is_public_member = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if (
            is_public_member
            and "spark" in annotations
            and annotations.get("return") is DataFrame
        ):
            commands[name.replace("_", "-")] = function
    return commands


def discover_plan_commands() -> CommandRegistry:
    """Return the runnable functions of the ``plans`` package, keyed by command name."""
    commands = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        commands |= discover_commands(importlib.import_module(module_info.name))
    return dict(sorted(commands.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run an event analytics job or report."""
    run("clickweir", "Event analytics on Spark.", discover_plan_commands(), argv)


def run(
    program: str,
    description: str,
    commands: CommandRegistry,
    argv: Sequence[str] | None,
) -> None:
    """Run the selected command, then write its result as Parquet or show the first rows."""
    args = vars(_build_parser(program, description, commands).parse_args(argv))
    function = commands[args["command"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickweir").setLevel(logging.INFO)
    spark = session_builder().appName(f"{program} {args['command']}").getOrCreate()
    kwargs = {
        parameter.name: _build_parameter_value(parameter, args)
        for parameter in _get_cli_parameters(function)
    }
    result_df = function(spark, **kwargs)
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(args["show"], truncate=False)


def _build_parser(
    program: str, description: str, commands: CommandRegistry
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    metavar_help = {"DURATION": duration.__doc__, "SOURCE": source.__doc__}
    for name, function in commands.items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_cli_parameters(function):
            for option, (option_type, default) in _get_parameter_options(
                parameter
            ).items():
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    **_get_argparse_kwargs(option_type, default),
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
        usage = subparser.format_usage()
        epilog_parts = (
            f"{metavar}: {text}"
            for metavar, text in metavar_help.items()
            if metavar in usage
        )
        subparser.epilog = " ".join(epilog_parts).replace("``", "")
    return parser


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    return (
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    )


def _get_parameter_options(
    parameter: inspect.Parameter,
) -> dict[str, tuple[type, object]]:
    """Return the type and default of each CLI option that a parameter expands to."""
    if not dataclasses.is_dataclass(parameter.default):
        return {parameter.name: (parameter.annotation, parameter.default)}
    prefix = "" if parameter.name == "options" else f"{parameter.name}_"
    return {
        prefix + field.name: (field.type, getattr(parameter.default, field.name))
        for field in dataclasses.fields(parameter.default)
    }


def _build_parameter_value(parameter: inspect.Parameter, args: dict) -> object:
    values = [args[option] for option in _get_parameter_options(parameter)]
    is_dataclass = dataclasses.is_dataclass(parameter.default)
    return type(parameter.default)(*values) if is_dataclass else values[0]


def _get_argparse_kwargs(option_type: type, default: object) -> dict:
    """Return the ``add_argument`` keyword arguments for an option of this type."""
    if option_type is bool:
        return {"action": "store_true"}
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {_as_argument(default)}"}
    if typing.get_origin(option_type) is Sequence:
        kwargs["nargs"] = "+"
    if typing.get_origin(option_type) in (Sequence, UnionType):
        option_type = typing.get_args(option_type)[0]
    if isinstance(default, Enum):
        kwargs["metavar"] = "|".join(choice.value for choice in option_type)
    return {
        "type": _CONVERTERS.get(option_type, option_type),
        "metavar": _METAVARS.get(option_type),
    } | kwargs


def _as_argument(value: object) -> str:
    """Format a value as it would be written on the command line."""
    if isinstance(value, tuple):
        return " ".join(map(_as_argument, value))
    if isinstance(value, timedelta):
        unit = next(
            name
            for name in reversed(_DURATION_UNITS)
            if not value % _DURATION_UNITS[name]
        )
        return f"{value // _DURATION_UNITS[unit]}{unit}"
    return value.value if isinstance(value, Enum) else str(value)
