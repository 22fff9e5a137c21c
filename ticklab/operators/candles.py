"""Open, high, low and close (OHLC) candles.

Trades are ordered by timestamp, then id, then price, so no result depends on row order or on
partitioning. All aggregates use map-side partial aggregation, so a hot symbol or interval shuffles
only one row per candle and task.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from ticklab.functions import clock, ohlc
from ticklab.functions.clock import EPOCH_GRID, DAY_MS, SECOND_MS, BucketGrid
from ticklab.functions.columns import explode_literals
from ticklab.functions.numeric import floor_div, relative_change
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.operators.series import with_exclusive_prefix_sum

STATE_KEY = ("start_ms", "width_ms", "symbol")
"""Key columns of a candle state; ``start_ms`` is in epoch milliseconds."""


def validate_widths(
    widths_ms: Iterable[int | None], base_width_ms: int = 1
) -> list[int]:
    """Return the sorted, distinct widths; each must be a positive multiple of the base width."""
    widths = list(widths_ms)
    if not widths or any(width is None or width < 1 for width in widths):
        raise ValueError(f"candle widths must be at least 1 ms, not {widths}")
    if any(width % base_width_ms for width in widths):
        raise ValueError(f"widths {widths} are not all multiples of {base_width_ms} ms")
    return sorted(set(widths))


def _group_by_candle(
    df: DataFrame,
    timestamp_ms: Column,
    widths: Sequence[int],
    grid: BucketGrid,
    by: Sequence[str] = (),
) -> GroupedData:
    width = (
        F.lit(widths[0]).cast("bigint")
        if len(widths) == 1
        else explode_literals(widths)
    )
    start_ms = grid.start(F.col("at_ms"), F.col("width_ms")).alias("start_ms")
    exploded = df.withColumn("at_ms", timestamp_ms).withColumn("width_ms", width)
    return exploded.groupBy(start_ms, "width_ms", "symbol", *by)


def candle_states(
    trades: DataFrame,
    widths_ms: Iterable[int],
    grid: BucketGrid = EPOCH_GRID,
    extra: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate trades into mergeable candle states per ``STATE_KEY`` and ``by``, in one scan.

    ``extra`` lists additional aggregates over each candle's trades. Without ``extra`` or ``by``,
    if all widths are multiples of the smallest, only that one is built from trades and the rest
    are rolled up.
    """
    min_width, *larger_widths = widths = validate_widths(widths_ms)
    if larger_widths and not (extra or by) and math.gcd(*widths) == min_width:
        return roll_up_or_reuse(
            candle_states(trades, [min_width], grid), min_width, widths, grid
        )
    if math.gcd(*widths, grid.origin_ms) % SECOND_MS:
        timestamp_ms = clock.epoch_ms("moment")
    else:
        timestamp_ms = clock.epoch_seconds("moment") * SECOND_MS
    return _group_by_candle(trades, timestamp_ms, widths, grid, by).agg(
        *ohlc.trade_aggregates(), *extra
    )


def roll_up(
    states: DataFrame,
    base_width_ms: int,
    widths_ms: Iterable[int],
    grid: BucketGrid = EPOCH_GRID,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Merge candle states of one width into multiples of that width on the same grid."""
    widths = validate_widths(widths_ms, base_width_ms)
    return _group_by_candle(states, F.col("start_ms"), widths, grid).agg(
        *ohlc.state_merge_aggregates(), *extra
    )


def roll_up_or_reuse(
    states: DataFrame,
    base_width_ms: int,
    widths_ms: Sequence[int],
    grid: BucketGrid = EPOCH_GRID,
) -> DataFrame:
    """Apply ``roll_up``, reusing the input states unchanged if the base width is requested."""
    larger_widths = [width for width in widths_ms if width != base_width_ms]
    if not larger_widths:
        return states
    rolled_up = roll_up(states, base_width_ms, larger_widths, grid)
    return states.unionByName(rolled_up) if base_width_ms in widths_ms else rolled_up


def flatten_states(states: DataFrame, grid: BucketGrid = EPOCH_GRID) -> DataFrame:
    """Flatten candle states into top-level columns, preserving any additional columns."""
    start_ms = F.col("start_ms")
    start = clock.timestamp_from_epoch_ms(start_ms)
    bucketed = states.withColumns(
        {
            "session_date": F.to_date(start),
            "bucket": grid.bucket(start_ms, F.col("width_ms")),
            "start": start,
        }
    )
    state_columns = ("start_ms", "opening", "high", "low", "closing")
    return bucketed.selectExpr(
        *(name for name in bucketed.columns if name not in state_columns),
        "opening.price AS open",
        "high",
        "low",
        "closing.price AS close",
        "opening.moment AS open_moment",
        "opening.deal_id AS open_deal_id",
        "closing.moment AS close_moment",
        "closing.deal_id AS close_deal_id",
    )


def candles(
    trades: DataFrame,
    widths_ms: Iterable[int],
    grid: BucketGrid = EPOCH_GRID,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Build one candle per symbol, width and bucket that has a trade.

    Columns: ``symbol``, ``width_ms``, ``session_date``, ``bucket``, ``start``, the OHLC prices,
    the timestamp and id of the opening and closing trades, and the ``extra`` aggregates.
    """
    return flatten_states(candle_states(trades, widths_ms, grid, extra), grid)


def closes_from_states(states: DataFrame, grid: BucketGrid = EPOCH_GRID) -> DataFrame:
    """Return ``width``, ``symbol``, ``bucket`` and the ``close`` price of each candle state."""
    if grid.daily:
        raise ValueError(
            "a series of closes needs bucket numbers that run on across days"
        )
    bucketed = states.withColumn(
        "bucket", grid.bucket(F.col("start_ms"), F.col("width_ms"))
    )
    return bucketed.selectExpr(
        "width_ms AS width", "symbol", "bucket", "closing.price AS close"
    )


def closes(trades: DataFrame, width_ms: int) -> DataFrame:
    """Return each symbol's last price per time interval: ``symbol``, ``bucket`` and ``close``."""
    return closes_from_states(candle_states(trades, [width_ms])).drop("width")


def session_window() -> WindowSpec:
    """Return a time-ordered window per symbol and date; the candle width bounds its size."""
    return Window.partitionBy("symbol", "session_date").orderBy("bucket")


def volume_candles(trades: DataFrame, width_ms: int) -> DataFrame:
    """Build candles with trade counts, volume by side, VWAP and open interest.

    ``trades`` must have one row per trade. Volumes that are not positive are treated as zero.
    """
    volume = F.greatest("volume", F.lit(0))
    open_interest = F.when(
        F.isnotnull("open_pos"), F.struct("moment", "deal_id", "open_pos")
    )

    def sum_volume(*directions: str) -> Column:
        return F.sum(F.when(F.col("direction").isin(*directions), volume).otherwise(0))

    aggregates = [
        F.count("*").alias("n_trades"),
        F.sum(volume).alias("volume"),
        sum_volume("B", "b").alias("buy_volume"),
        sum_volume("S", "s").alias("sell_volume"),
        F.try_divide(F.sum(F.col("price") * volume), F.sum(volume)).alias("vwap"),
        F.max(open_interest)["open_pos"].alias("open_pos"),
    ]
    return candles(trades, [width_ms], extra=aggregates)


def fill_gaps(bars: DataFrame, width_ms: int, close_ms: int) -> DataFrame:
    """Forward-fill time-based candles from each day's first trade to the session close.

    An interval without trades repeats the last close and has ``traded`` set to false. ``close_ms``
    is the time of day that falls within the last interval.
    """
    bucket = F.col("bucket")
    closing_bucket = (
        bucket - F.pmod(bucket, clock.buckets_per_day(width_ms)) + close_ms // width_ms
    )
    fill_until = F.coalesce(
        F.lead(bucket).over(session_window()) - 1, F.greatest(bucket, closing_bucket)
    )
    exploded = bars.withColumn("until", fill_until).withColumn(
        "slot", F.explode(F.sequence(bucket, "until"))
    )
    has_trades = F.col("slot") == bucket
    close = F.col("close")
    return exploded.select(
        "symbol",
        "session_date",
        F.col("slot").alias("bucket"),
        clock.interval_start(width_ms, "slot").alias("start"),
        *(
            F.when(has_trades, F.col(price)).otherwise(close).alias(price)
            for price in PRICE_COLUMNS
        ),
        has_trades.alias("traded"),
    )


def daily_candles(trades: DataFrame) -> DataFrame:
    """Build daily candles per symbol, with the overnight gap and the close-to-close return.

    Each window partition has one row per trading day, regardless of the number of trades.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("session_date")
    return (
        candles(trades, [DAY_MS])
        .select("symbol", "session_date", *PRICE_COLUMNS)
        .withColumn("previous_close", F.lag("close").over(symbol_window))
        .withColumn("overnight_gap", relative_change("open", "previous_close"))
        .withColumn("day_return", relative_change("close", "previous_close"))
    )


def volume_bars(trades: DataFrame, lots_per_bar: int) -> DataFrame:
    """Build bars of roughly equal volume; a trade is never split, so bar numbers may have gaps.

    ``trades`` must have one row per ``deal_id``.
    """
    valid_trades = trades.where("volume > 0").select(
        "symbol", "moment", "deal_id", "price", "volume"
    )
    cumulative = with_exclusive_prefix_sum(
        valid_trades, ["symbol"], ["moment", "deal_id"], "volume", "lots_before"
    )
    return (
        cumulative.groupBy(
            floor_div("lots_before", lots_per_bar).alias("bar"), "symbol"
        )
        .agg(
            *ohlc.trade_aggregates(),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_trades"),
        )
        .select(
            "symbol",
            "bar",
            F.col("opening.moment").alias("first_moment"),
            F.col("closing.moment").alias("last_moment"),
            *ohlc.price_columns(),
            "volume",
            "n_trades",
        )
    )
