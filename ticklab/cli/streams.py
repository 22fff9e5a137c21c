"""Commands that stream from a landing directory, continuously or until all available files are read."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from ticklab.cli import options
from ticklab.functions.clock import MINUTE_MS
from ticklab.matrix.cells import matrix, vector
from ticklab.operators.selection import MAIN_SESSION
from ticklab.operators.tiles import members_by, symbol_pairs
from ticklab.sources.tables import read_table
from ticklab.streaming.base import StreamJob
from ticklab.streaming.candles import ClosedCandles, LiveCandles, TapeCandles
from ticklab.streaming.correlation import LiveCorrelations
from ticklab.streaming.matrix import LiveProduct
from ticklab.streaming.trades import DistinctTrades, PriceBoard


def _build_correlation_stream(
    spark: SparkSession, root: str, securities: str, **parameters
) -> StreamJob:
    members = members_by(read_table(spark, securities, "securities"), "underlying")
    return LiveCorrelations(spark, root, symbol_pairs(members), **parameters)


def _build_product_stream(spark: SparkSession, root: str, cells: str) -> StreamJob:
    cells_df = read_table(spark, cells, "matrix_cells")
    return LiveProduct(spark, root, matrix(cells_df, "A"), vector(cells_df, "V"))


def _run_stream(
    build: Callable[..., StreamJob],
    spark: SparkSession,
    landing: str,
    output: str,
    once: bool,
    **parameters,
) -> None:
    trigger = {"availableNow": True} if once else {}
    build(spark, output, **parameters).start(landing, **trigger).awaitTermination()


def register(commands: options.Subcommands) -> None:
    """Register the streaming commands."""

    def add_command(
        name: str, build: Callable[..., StreamJob], description: str, *inputs: str
    ):
        command = commands.add(
            name, partial(_run_stream, build), description, "landing", *inputs
        )
        command.add_argument(
            "--once", action="store_true", help="stop when all files are read"
        )
        return command

    live = add_command("stream-candles", LiveCandles, "live candles from the feed")
    tape = add_command("stream-tape", TapeCandles, "live candles from tape files")
    closed = add_command(
        "stream-closed", ClosedCandles, "publish each candle once, when it is final"
    )
    correlations = add_command(
        "stream-correlations",
        _build_correlation_stream,
        "live daily correlations",
        "securities",
    )
    add_command(
        "stream-trades", DistinctTrades, "append the feed's trades without copies"
    )
    add_command("stream-board", PriceBoard, "a live board of last prices")
    add_command(
        "stream-product",
        _build_product_stream,
        "A times V while changes to A arrive",
        "cells",
    )

    closed.add_argument(
        "--lateness", dest="lateness_ms", type=int, default=10 * MINUTE_MS, help="in ms"
    )
    for command in (live, tape):
        options.add_widths_option(command, (MINUTE_MS,))
    for command in (closed, correlations):
        options.add_width_option(command)
    for command in (live, tape, closed, correlations):
        options.add_selection_options(command, MAIN_SESSION)
