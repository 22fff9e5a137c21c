"""Run candle, correlation and matrix jobs on Spark."""

import argparse
import logging
from collections.abc import Sequence

from ticklab.cli import file_jobs, queries, stores, streams, trading
from ticklab.cli.options import Subcommands, group_selection_options
from ticklab.jobs.result import JobResult
from ticklab.session import build_session, local_settings


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each command's option destinations match its handler's parameter names."""
    parser = argparse.ArgumentParser(prog="ticklab", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = Subcommands(parser)
    for module in (file_jobs, trading, stores, streams, queries):
        module.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print a summary of its output."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    handler, cores, spark_conf = (
        options.pop(name) for name in ("run", "local", "conf")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ticklab").setLevel(logging.INFO)
    try:
        options = group_selection_options(options)
        spark = build_session(
            (local_settings(cores) if cores else {}) | dict(spark_conf or ())
        )
        result = handler(spark, **options)
    except ValueError as error:
        parser.exit(2, f"ticklab: {error}\n")
    rejected_suffix = (
        f"; rejected: {result.rejected}" if isinstance(result, JobResult) else ""
    )
    print(f"wrote {options['output']}{rejected_suffix}")
