"""Command for running a predefined query."""

import argparse
import inspect

from pyspark.sql import SparkSession

from ticklab.cli import options
from ticklab.plans.catalog import ready_made_queries


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    query = ready_made_queries().get(name)
    if query is None:
        raise ValueError(f"there is no query {name!r}; see 'ticklab query --help'")
    query(spark, data_dir).write.parquet(output)


def register(commands: options.Subcommands) -> None:
    """Register the ``query`` command and list the available queries in its help text."""
    description = "write a ready-made query's result to a new Parquet folder"
    command = commands.add("query", _run_query, description, "name", "data_dir")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in ready_made_queries().items()
    )
