"""Commands that incrementally update stored tables. Each is safe to rerun after an interruption.

The feed is a directory of Parquet files with any layout. Each run reads only new files.
"""

from pyspark.sql import SparkSession

from ticklab.cli import options
from ticklab.functions.clock import MINUTE_MS
from ticklab.jobs.candle_store import CandleStore, RestatedCandleStore
from ticklab.jobs.correlation_history import CorrelationHistory
from ticklab.jobs.product_store import ProductStore
from ticklab.jobs.trade_store import TradeStore
from ticklab.matrix.cells import matrix
from ticklab.operators.selection import MAIN_SESSION
from ticklab.operators.tiles import members_by
from ticklab.sources.tables import read_table
from ticklab.streaming.feed import process_new_files


def _upsert_trades(
    spark: SparkSession, feed: str, output: str, per_commit: int
) -> None:
    store = TradeStore(spark, output)
    process_new_files(
        spark,
        feed,
        output,
        lambda batch_df, batch_id: store.upsert(batch_df, per_commit, batch_id),
    )


def _merge_candles(
    spark: SparkSession, feed: str, output: str, per_commit: int, **parameters
) -> None:
    store = CandleStore(spark, output, **parameters)
    process_new_files(
        spark,
        feed,
        output,
        lambda batch_df, batch_id: store.merge(batch_df, per_commit, batch_id),
    )


def _restate_candles(spark: SparkSession, feed: str, output: str, **parameters) -> None:
    store = RestatedCandleStore(spark, output, **parameters)
    process_new_files(spark, feed, output, lambda batch_df, _: store.restate(batch_df))


def _extend_correlation_history(
    spark: SparkSession,
    feed: str,
    securities: str,
    output: str,
    per_commit: int,
    **parameters
) -> None:
    members = members_by(read_table(spark, securities, "securities"), "sector")
    history = CorrelationHistory(spark, output, members, **parameters)
    process_new_files(
        spark, feed, output, lambda batch_df, _: history.extend(batch_df, per_commit)
    )


def _update_product(spark: SparkSession, cells: str, changes: str, output: str) -> None:
    store = ProductStore(spark, output)
    cells_df = read_table(spark, cells, "matrix_cells")
    store.initialise(matrix(cells_df, "A"), matrix(cells_df, "B"))
    store.apply(read_table(spark, changes, "matrix_changes"))


def register(commands: options.Subcommands) -> None:
    """Register the commands that update stored tables."""
    add_command = commands.add
    upsert = add_command(
        "upsert-trades",
        _upsert_trades,
        "keep the latest version of every trade",
        "feed",
    )
    merge = add_command(
        "merge-candles",
        _merge_candles,
        "merge new deliveries into stored candles",
        "feed",
    )
    restate = add_command(
        "restate-candles",
        _restate_candles,
        "rebuild the dates of amended trades",
        "feed",
    )
    extend = add_command(
        "extend-correlations",
        _extend_correlation_history,
        "add days to sector correlations",
        "feed",
        "securities",
    )
    add_command(
        "update-product",
        _update_product,
        "apply changes of A to a stored A times B",
        "cells",
        "changes",
    )

    for command, width_ms in (
        (merge, MINUTE_MS),
        (restate, MINUTE_MS),
        (extend, 5 * MINUTE_MS),
    ):
        options.add_width_option(command, width_ms)
        options.add_selection_options(command, MAIN_SESSION)
    for command in (upsert, merge, extend):
        command.add_argument(
            "--per-commit", type=int, default=1, help="days to commit at a time"
        )
