"""Commands for file-based batch jobs."""

from pyspark.sql import SparkSession

from ticklab.cli import options
from ticklab.functions.clock import HOUR_MS, MINUTE_MS
from ticklab.jobs import candle_store, matrices, runs, tape, tape_store
from ticklab.jobs.result import JobResult
from ticklab.operators.selection import (
    MAIN_SESSION,
    OPENING_PAIR,
    WHOLE_MARKET,
    Selection,
)
from ticklab.operators.trades import filter_usable
from ticklab.sources.tables import read_table


def _run_extract(spark: SparkSession, deals: str, **parameters) -> JobResult:
    return tape.extract(read_table(spark, deals, "deals"), **parameters)


def _run_submissions(
    spark: SparkSession, deals: str, submissions: str, output: str
) -> JobResult:
    submissions_df = read_table(spark, submissions, "candle_runs")
    return runs.build_runs(read_table(spark, deals, "deals"), submissions_df, output)


def _store_base_candles(
    spark: SparkSession, deals: str, output: str, width_ms: int, selection: Selection
) -> None:
    trades = selection.apply(filter_usable(read_table(spark, deals, "deals")))
    candle_store.store_base_candles(trades, width_ms, output)


def register(commands: options.Subcommands) -> None:
    """Register the commands that process tape files and matrix folders."""
    add_command = commands.add

    candles = add_command(
        "candles", tape.build_session_candles, "session candles per symbol", "source"
    )
    options.add_width_option(candles, default=None)
    extract = add_command(
        "extract", _run_extract, "cut tape files out of the feed", "deals"
    )
    for command in (candles, extract):
        options.add_selection_options(command, WHOLE_MARKET)

    multi_width = add_command(
        "multi-width",
        tape.build_multi_width_candles,
        "candles of many widths",
        "source",
    )
    correlate = add_command(
        "correlate", tape.correlate_returns, "return correlations of pairs", "source"
    )
    correlate.add_argument(
        "--shifts", type=options.integers, help="lags in candles, as in 0,1,2"
    )
    for command in (multi_width, correlate):
        options.add_widths_option(command, tape.DEFAULT_WIDTHS)
        options.add_selection_options(command, OPENING_PAIR)

    multiply = add_command(
        "multiply", matrices.multiply, "multiply two matrix folders", "left", "right"
    )
    multiply.add_argument(
        "--tags", default="ABC", help="tags of both factors and of the product"
    )
    multiply.add_argument(
        "--value-format", default="%.3f", help="Java format of the values"
    )
    multiply.add_argument(
        "--groups", type=int, default=1, help="least number of blocks per side"
    )
    transpose = add_command(
        "transpose", matrices.transpose_folder, "transpose a matrix folder", "source"
    )
    transpose.add_argument(
        "--tags", default="AB", help="tags of the matrix and of its transpose"
    )

    for command in (candles, extract, multi_width, correlate, multiply, transpose):
        options.add_partitions_option(command)

    base = add_command(
        "base-candles",
        _store_base_candles,
        "write candles that wider ones can be derived from",
        "deals",
    )
    options.add_width_option(base)
    options.add_selection_options(base, MAIN_SESSION)
    roll_up = add_command(
        "roll-up", candle_store.roll_up_stored, "derive wider candles", "base"
    )
    roll_up.add_argument(
        "--base-width", dest="base_width_ms", type=int, default=MINUTE_MS, help="in ms"
    )
    options.add_widths_option(roll_up, (5 * MINUTE_MS, HOUR_MS))

    add_command(
        "runs",
        _run_submissions,
        "candles for a table of parameter sets",
        "deals",
        "submissions",
    )
    add_command(
        "ingest-tape",
        tape_store.ingest,
        "load new tape files into a typed table",
        "source",
    )
    add_command(
        "ingest-matrices",
        matrices.ingest,
        "load matrix folders into a typed table",
        "root",
    )
