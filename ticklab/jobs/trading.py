"""Trading research jobs on the typed feed. A rerun overwrites the previous run's tables."""

from pyspark.sql import DataFrame

from ticklab.functions.clock import MINUTE_MS
from ticklab.operators import backtest, continuous
from ticklab.operators.backtest import Strategy
from ticklab.operators.candles import closes
from ticklab.operators.selection import MAIN_SESSION, Selection
from ticklab.operators.trades import latest_versions, filter_usable
from ticklab.sinks.layout import write_table
from ticklab.storage.scratch import scratch_scope, stage

DEFAULT_WIDTH = 5 * MINUTE_MS


def build_continuous_contracts(
    deals: DataFrame,
    securities: DataFrame,
    output: str,
    width_ms: int = DEFAULT_WIDTH,
    selection: Selection = MAIN_SESSION,
) -> DataFrame:
    """Write ``<output>/rolls`` and the back-adjusted ``<output>/candles``, and return the candles.

    Trades are deduplicated to their latest version before the selection is applied.
    """
    trades = selection.apply(latest_versions(filter_usable(deals), ["volume"]))
    with scratch_scope():
        candles = stage(continuous.contract_candles(trades, securities, width_ms)).frame
        schedule = stage(continuous.roll_schedule(candles))
        write_table(continuous.roll_events(schedule.frame), f"{output}/rolls")
        return write_table(
            continuous.splice_contracts(candles, schedule), f"{output}/candles"
        )


def backtest_pairs(
    deals: DataFrame,
    members: DataFrame,
    output: str,
    width_ms: int = DEFAULT_WIDTH,
    selection: Selection = MAIN_SESSION,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Write each date's selected pairs to ``<output>/pairs`` and positions to ``<output>/positions``.

    Pairs are formed within the groups of ``members``. Returns the positions.
    """
    prices = closes(selection.apply(filter_usable(deals)), width_ms)
    with scratch_scope():
        daily_closes = stage(backtest.pack_daily_closes(prices, width_ms))
        pairs = backtest.choose_pairs(daily_closes.frame, members, strategy)
        written_pairs = write_table(pairs, f"{output}/pairs")
        positions = backtest.simulate_positions(
            written_pairs, daily_closes, width_ms, strategy
        )
        return write_table(positions, f"{output}/positions")
