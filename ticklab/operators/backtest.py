"""Walk-forward backtest of a mean-reversion pairs trading strategy.

A pair's *spread* is the log ratio of its closes. Daily summaries for all pairs in a group are
computed in tiles, and closes are joined only for the selected pairs, one day at a time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.clock import buckets_per_day, interval_start
from ticklab.functions.numeric import relative_change
from ticklab.operators import correlation, moments
from ticklab.operators.pairs import PAIR_KEY
from ticklab.operators.series import pack_segments, with_segment
from ticklab.operators.skew import balanced_join, hash_repartition
from ticklab.storage.scratch import Sized


@dataclass(frozen=True)
class Strategy:
    """Pair selection thresholds and the z-score at which a position is opened."""

    min_returns: int = 20
    min_correlation: float = 0.7
    min_deviation: float = 1e-9
    entry_z: float = 2.0

    def __post_init__(self) -> None:
        if not (self.min_deviation > 0 and self.entry_z > 0):
            raise ValueError("min_deviation and entry_z must be positive")


def pack_daily_closes(closes: DataFrame, width_ms: int) -> DataFrame:
    """Pack each symbol's positive closes by day; ``segment`` is days since the Unix epoch."""
    segmented = with_segment(closes.where("close > 0"), buckets_per_day(width_ms))
    return pack_segments(segmented, ["symbol"], "close")


def choose_pairs(
    packed_closes: DataFrame, members: DataFrame, strategy: Strategy
) -> DataFrame:
    """Select the pairs to trade on each ``session_date``, using only their full prior history.

    Returns that history's ``n_returns``, ``correlation``, ``spread_mean`` and (population)
    ``spread_deviation``. A pair appears only on dates when its symbols share an interval.
    """
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("segment")
    spread_moments = moments.PrecedingMoments("n_shared", pair_window)
    sum_of_squares = spread_moments.centred_sum("own_squares", "own_mean", "own_mean")
    spread_stats = {
        "spread_mean": spread_moments.mean("own_mean"),
        "spread_deviation": F.sqrt(sum_of_squares / spread_moments.count()),
    }
    summaries = correlation.spread_summaries(packed_closes, members).withColumns(
        spread_stats
    )
    histories = moments.moments_before_segment(
        summaries, PAIR_KEY, *spread_stats
    ).select(
        F.date_from_unix_date(F.col("segment").cast("int")).alias("session_date"),
        *PAIR_KEY,
        "n_returns",
        moments.correlation(),
        *spread_stats,
    )
    return correlation.filter_reliable(histories, strategy.min_returns).where(
        (F.col("correlation") >= strategy.min_correlation)
        & (F.col("spread_deviation") >= strategy.min_deviation)
    )


def _with_points(selected_pairs: DataFrame, packed_closes: Sized) -> DataFrame:
    """Add ``points``: the day's shared intervals in time order, with their closes and z-scores."""
    pair_days = hash_repartition(selected_pairs, *PAIR_KEY, "session_date")
    pair_days = pair_days.withColumn(
        "segment", F.unix_date("session_date").cast("bigint")
    )
    for leg in moments.SIDES:
        closes_expr = f"map_from_arrays(buckets, values) AS closes{leg}"
        leg_closes = packed_closes.select(f"symbol AS sec{leg}", "segment", closes_expr)
        pair_days = balanced_join(pair_days, leg_closes, [f"sec{leg}", "segment"])

    def build_point(bucket: Column, close1: Column, close2: Column) -> Column:
        z = (F.log(close1 / close2) - F.col("spread_mean")) / F.col("spread_deviation")
        fields = {"bucket": bucket, "close1": close1, "close2": close2, "z": z}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    all_points = F.map_values(F.map_zip_with("closes1", "closes2", build_point))
    shared_points = F.filter(all_points, lambda point: point["z"].isNotNull())
    return pair_days.select(*PAIR_KEY, F.sort_array(shared_points).alias("points"))


def _entry_exit_points(entry_z: float) -> Column:
    """Return the pair's alternating entry and exit ``points``."""
    last_bucket = F.element_at("points", -1)["bucket"]

    def append_if_signal(signals: Column, point: Column) -> Column:
        is_last = point["bucket"] == last_bucket
        should_enter = (F.abs(point["z"]) >= entry_z) & ~is_last
        should_exit = (
            F.signum(F.try_element_at(signals, F.lit(-1))["z"]) * point["z"] <= 0
        ) | is_last
        is_signal = F.when(F.size(signals) % 2 == 0, should_enter).otherwise(
            should_exit
        )
        return F.when(is_signal, F.array_append(signals, point)).otherwise(signals)

    return F.aggregate("points", F.slice("points", 1, 0), append_if_signal)


def simulate_positions(
    selected_pairs: DataFrame, packed_closes: Sized, width_ms: int, strategy: Strategy
) -> DataFrame:
    """Simulate trading the selected pairs and return each position with its ``side`` and ``pnl``.

    A flat pair enters against a spread at least ``entry_z`` standard deviations from its mean,
    except in the day's last interval. It exits when the spread reverts to the mean, or else in that
    last interval, and may re-enter from the next one. Side 1 is long ``sec1`` and short ``sec2``.
    """
    entries = F.filter("turns", lambda _, idx: idx % 2 == 0).alias("entry")
    exits = F.filter("turns", lambda _, idx: idx % 2 == 1).alias("exit")
    side = -F.signum("entry.z").cast("int")
    return1, return2 = (
        relative_change(f"exit.close{leg}", f"entry.close{leg}")
        for leg in moments.SIDES
    )
    return (
        _with_points(selected_pairs, packed_closes)
        .withColumn("turns", _entry_exit_points(strategy.entry_z))
        .select(*PAIR_KEY, F.inline(F.arrays_zip(entries, exits)))
        .select(
            *PAIR_KEY,
            interval_start(width_ms, "entry.bucket").alias("entry_start"),
            interval_start(width_ms, "exit.bucket").alias("exit_start"),
            side.alias("side"),
            (side * (return1 - return2)).alias("pnl"),
        )
    )
