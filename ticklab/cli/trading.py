"""Commands for trading research on the typed feed."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from ticklab.cli import options
from ticklab.jobs import trading
from ticklab.operators.backtest import Strategy
from ticklab.operators.impact import DEFAULT_HORIZONS, price_impact
from ticklab.operators.selection import MAIN_SESSION, Selection
from ticklab.operators.tiles import members_by
from ticklab.operators.trades import latest_versions, filter_usable
from ticklab.sinks.layout import write_table
from ticklab.sources.tables import read_table


def _run_continuous_contracts(
    spark: SparkSession, deals: str, securities: str, **parameters
) -> None:
    securities_df = read_table(spark, securities, "securities")
    trading.build_continuous_contracts(
        read_table(spark, deals, "deals"), securities_df, **parameters
    )


def _run_backtest(
    spark: SparkSession,
    deals: str,
    securities: str,
    output: str,
    width_ms: int,
    selection: Selection,
    **limits,
) -> None:
    deals_df = read_table(spark, deals, "deals")
    strategy = Strategy(**limits)
    members = members_by(read_table(spark, securities, "securities"), "sector")
    trading.backtest_pairs(deals_df, members, output, width_ms, selection, strategy)


def _run_price_impact(
    spark: SparkSession, deals: str, output: str, horizons: Sequence[int]
) -> None:
    trades = latest_versions(
        filter_usable(read_table(spark, deals, "deals")), ["volume", "direction"]
    )
    write_table(price_impact(trades, horizons), output)


def register(commands: options.Subcommands) -> None:
    """Register the trading research commands."""
    add_command = commands.add
    inputs = ("deals", "securities")
    splice = add_command(
        "splice",
        _run_continuous_contracts,
        "one continuous candle series per underlying",
        *inputs,
    )
    backtest = add_command(
        "backtest",
        _run_backtest,
        "trade the spreads of correlated sector pairs",
        *inputs,
    )
    for command in (splice, backtest):
        options.add_width_option(command, trading.DEFAULT_WIDTH)
        options.add_selection_options(command, MAIN_SESSION)
    add_threshold = backtest.add_argument
    add_threshold(
        "--min-returns", type=int, default=Strategy.min_returns, help="on earlier days"
    )
    add_threshold(
        "--min-correlation",
        type=float,
        default=Strategy.min_correlation,
        help="of those",
    )
    add_threshold(
        "--entry-z",
        type=float,
        default=Strategy.entry_z,
        help="deviations at which to enter",
    )

    impact = add_command(
        "price-impact",
        _run_price_impact,
        "how far prices follow buyers and sellers",
        "deals",
    )
    impact.add_argument(
        "--horizons", type=options.integers, default=DEFAULT_HORIZONS, help="in ms"
    )
