"""Shared CLI options."""

import argparse
from collections.abc import Callable
from dataclasses import fields
from typing import Any

from ticklab.functions.clock import MINUTE_MS
from ticklab.operators.selection import Selection


class Subcommands:
    """Helper for registering subcommands on an argument parser."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self, name: str, handler: Callable, description: str, *inputs: str
    ) -> argparse.ArgumentParser:
        """Add a subcommand that passes the positional ``inputs`` and an output path to ``handler``."""
        command = self._subparsers.add_parser(
            name,
            help=description,
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for arg_name in (*inputs, "output"):
            command.add_argument(arg_name)
        command.set_defaults(run=handler)
        return command


def integers(text: str) -> tuple[int, ...]:
    """Parse a comma-separated list of integers, such as ``5,10``."""
    return tuple(map(int, text.split(",")))


def _parse_symbols(text: str) -> tuple[str, ...]:
    return tuple(text.split("|"))


def add_width_option(
    command: argparse.ArgumentParser, default: int | None = MINUTE_MS
) -> None:
    """Add the ``--width`` option, which is required if it has no default."""
    command.add_argument(
        "--width",
        dest="width_ms",
        type=int,
        default=default,
        required=not default,
        help="in ms",
    )


def add_widths_option(
    command: argparse.ArgumentParser, default: tuple[int, ...]
) -> None:
    """Add the ``--widths`` option."""
    command.add_argument(
        "--widths", dest="widths_ms", type=integers, default=default, help="in ms"
    )


def add_partitions_option(command: argparse.ArgumentParser) -> None:
    """Add the ``--partitions`` option."""
    command.add_argument(
        "--partitions", type=int, help="number of tasks that reduce and write"
    )


def add_selection_options(
    command: argparse.ArgumentParser, defaults: Selection
) -> None:
    """Add options to filter by symbol, date and time of day."""
    if defaults.symbols is None:
        command.add_argument(
            "--pattern", default=defaults.pattern, help="regex for whole symbols"
        )
    else:
        command.add_argument(
            "--securities",
            dest="symbols",
            type=_parse_symbols,
            default=defaults.symbols,
            help="A|B|...",
        )
    command.add_argument(
        "--date-from", type=int, default=defaults.date_from, help="yyyyMMdd"
    )
    command.add_argument(
        "--date-to", type=int, default=defaults.date_to, help="inclusive"
    )
    command.add_argument(
        "--time-from", type=int, default=defaults.time_from, help="HHmm"
    )
    command.add_argument(
        "--time-to", type=int, default=defaults.time_to, help="inclusive"
    )


def group_selection_options(options: dict[str, Any]) -> dict[str, Any]:
    """Return the parsed options with any filter options grouped into a single ``selection`` entry."""
    field_names = {field.name for field in fields(Selection)}
    filters = {name: value for name, value in options.items() if name in field_names}
    other_options = {
        name: value for name, value in options.items() if name not in field_names
    }
    return (
        other_options | {"selection": Selection(**filters)}
        if filters
        else other_options
    )
