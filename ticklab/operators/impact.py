"""How far the price follows buyers and sellers after their trades.

The price some time after a trade is an as-of lookup. It is done without a join: each symbol's day
is cut into segments, each segment borrows the trades that its longest horizon can reach, and one
sorted pass serves all horizons. Trades of one instant, price and side enter that pass as one row.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.clock import MINUTE_MS, SECOND_MS
from ticklab.functions.numeric import floor_div

DEFAULT_HORIZONS = (SECOND_MS, MINUTE_MS, 5 * MINUTE_MS)

# A segment spans this many longest horizons, so about one row in as many is borrowed.
_HORIZONS_PER_SEGMENT = 6
_US_PER_MS = 1000
_DAY_KEY = ("symbol", "trade_date")


def _price_levels(trades: DataFrame) -> DataFrame:
    """Totals per symbol, instant, price and ``side``, which is null for unmeasured trades."""
    since_midnight = "moment - CAST(to_date(moment) AS TIMESTAMP_NTZ)"
    direction = F.col("direction")
    side = F.when(direction.isin("B", "b"), 1).when(direction.isin("S", "s"), -1)
    return (
        trades.withColumns(
            {
                "trade_date": F.to_date("moment"),
                "at_us": F.expr(f"({since_midnight}) div INTERVAL '0.000001' SECOND"),
                "side": F.when(F.col("volume") > 0, side),
            }
        )
        .groupBy(*_DAY_KEY, "at_us", "price", "side")
        .agg(
            F.count("*").alias("n_trades"),
            F.expr("sum(volume) FILTER (WHERE side IS NOT NULL) AS volume"),
            F.max("deal_id").alias("last_id"),
        )
    )


def _markouts(levels: DataFrame, horizons_ms: Sequence[int]) -> DataFrame:
    """Each measured level once per ``horizon_ms``, with the ``move`` in favour of its side."""
    reach_us = max(horizons_ms) * _US_PER_MS
    span_us = _HORIZONS_PER_SEGMENT * reach_us
    home = floor_div("at_us", span_us)
    needed_in = F.sequence(floor_div(F.col("at_us") - reach_us, span_us), home)
    in_time = Window.partitionBy(*_DAY_KEY, "segment").orderBy("at_us")

    moves = []
    for horizon in horizons_ms:
        # A frame that only grows is updated row by row; a sliding one would be summed anew.
        until_then = in_time.rangeBetween(
            Window.unboundedPreceding, horizon * _US_PER_MS
        )
        later = F.max_by("price", F.struct("at_us", "last_id")).over(until_then)
        move = (F.col("side") * (later - F.col("price"))).alias("move")
        moves.append(F.struct(F.lit(horizon).cast("bigint").alias("horizon_ms"), move))
    return (
        levels.withColumn("segment", F.explode(needed_in))
        .withColumn("moves", F.array(*moves))
        .where((F.col("segment") == home) & F.isnotnull("side"))
        .select(*_DAY_KEY, "n_trades", "volume", F.inline("moves"))
    )


def price_impact(
    trades: DataFrame, horizons_ms: Iterable[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Per symbol, ``trade_date`` and horizon, the volume-weighted mean move as ``impact``.

    ``trades`` must have one row per ``deal_id``. Buys and sells of a positive volume are measured.
    A move runs from the trade's price to that of the date's last trade, of any kind, up to the
    horizon, and is positive if the price rose after a buy or fell after a sell. ``n_with`` and
    ``n_against`` count the positive and the negative moves among the ``n_trades``.
    """
    horizons = sorted(set(horizons_ms))
    if not horizons or horizons[0] < 1:
        raise ValueError(f"horizons must be at least 1 ms, not {horizons}")
    return (
        _markouts(_price_levels(trades), horizons)
        .groupBy(*_DAY_KEY, "horizon_ms")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("volume").alias("volume"),
            F.expr("sum(if(move > 0, n_trades, 0)) AS n_with"),
            F.expr("sum(if(move < 0, n_trades, 0)) AS n_against"),
            F.expr("sum(move * volume) / sum(volume) AS impact"),
        )
    )
