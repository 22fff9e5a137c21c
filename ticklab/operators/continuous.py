"""Continuous price series per underlying, spliced from its most traded contracts.

Trades are aggregated into candles first. Contract selection then works on one row per contract and
date, so no window grows with the number of trades.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.clock import buckets_per_day
from ticklab.functions.numeric import or_zero
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.operators.candles import candles
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Sized


def contract_candles(
    trades: DataFrame, securities: DataFrame, width_ms: int
) -> DataFrame:
    """Build time-based candles for contracts with an ``underlying``; ``lots`` sums positive volume.

    ``trades`` must have one row per trade, and the width must divide a day evenly.
    """
    buckets_per_day(width_ms)
    total_lots = F.sum(F.greatest("volume", F.lit(0)).cast("decimal(19, 0)")).alias(
        "lots"
    )
    contracts = securities.select("symbol", "underlying").dropna()
    bars = candles(trades, [width_ms], extra=[total_lots]).join(contracts, "symbol")
    return bars.select(
        "underlying", "symbol", "session_date", "start", *PRICE_COLUMNS, "lots"
    )


def roll_schedule(bars: DataFrame) -> DataFrame:
    """Select each underlying's active ``symbol`` for all of its dates in ``bars`` except the first.

    The active contract has the highest volume on the underlying's previous date; ties go to the
    first symbol in byte order. When it differs from ``old_symbol``, ``gap`` is its last price
    before the date minus the old contract's. ``adjustment`` is the sum of the gaps on later dates.
    """
    contract_window = Window.partitionBy("underlying", "symbol").orderBy("session_date")
    underlying_window = Window.partitionBy("underlying").orderBy("session_date")
    later_dates_window = underlying_window.orderBy(F.desc("session_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    top_contracts = (
        bars.groupBy("underlying", "symbol", "session_date")
        .agg(F.sum("lots").alias("lots"), F.max_by("close", "start").alias("close"))
        .withColumn(
            "next", F.lead(F.struct("session_date", "close")).over(contract_window)
        )
        .groupBy("underlying", "session_date")
        .agg(F.expr("min(struct(-lots AS rank, symbol, close, next)) AS leader"))
    )
    # The old contract was the most traded two dates ago and may have no trades on the date between.
    old_price = "if(old.next.session_date < session_date, old.next.close, old.close)"
    return (
        top_contracts.withColumn("active", F.lag("leader").over(underlying_window))
        .withColumn("old", F.lag("leader", 2).over(underlying_window))
        .where("active IS NOT NULL")
        .selectExpr(
            "underlying",
            "session_date",
            "old.symbol AS old_symbol",
            "active.symbol AS symbol",
            f"if(active.symbol <> old.symbol, active.close - {old_price}, NULL) AS gap",
        )
        .withColumn("adjustment", or_zero(F.sum("gap").over(later_dates_window)))
    )


def roll_events(schedule: DataFrame) -> DataFrame:
    """Return one row per change of the active contract in a ``roll_schedule``."""
    return schedule.where("gap IS NOT NULL").selectExpr(
        "underlying",
        "session_date AS roll_date",
        "old_symbol",
        "symbol AS new_symbol",
        "gap",
    )


def splice_contracts(bars: DataFrame, schedule: Sized) -> DataFrame:
    """Return the active contracts' candles, back-adjusted by adding ``adjustment`` to prices."""
    join_keys = ["symbol", "session_date"]
    active_bars = balanced_join(
        bars, schedule.select(*join_keys, "adjustment"), join_keys
    )
    adjusted_prices = (f"{price} + adjustment AS {price}" for price in PRICE_COLUMNS)
    return active_bars.selectExpr(
        "underlying", "start", "symbol", *adjusted_prices, "adjustment"
    )
