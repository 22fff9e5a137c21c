"""Anomaly detection for candles: bad prints and correlation breaks with sector peers.

Moves are normalised by the symbol's baseline, ``usual_move``, a high quantile of its absolute
close-to-close changes. This works for contracts that trade near or below zero, and is robust to the
outliers being detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import clamp, pearson
from ticklab.operators.candles import session_window
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Sized, stage

# Moves are clipped to this multiple of the baseline before fitting.
_CLIP_LIMIT = 3.0

# Lower bound on the residual variance, for symbols that track their sector almost perfectly.
_MIN_RESIDUAL_VARIANCE = 0.01


def _candle_moves(bars: DataFrame) -> DataFrame:
    """Compute each candle's move and excursion beyond both neighbours, over sqrt(elapsed time)."""
    window = session_window()
    bucket, high, low, close = map(F.col, ("bucket", "high", "low", "close"))
    neighbour_prices = [
        shift(price).over(window)
        for shift in (F.lag, F.lead)
        for price in ("open", "close")
    ]
    gap_before = bucket - F.lag(bucket).over(window)
    gap_after = F.lead(bucket).over(window) - bucket
    raw_excursion = F.greatest(
        high - F.greatest(*neighbour_prices), F.least(*neighbour_prices) - low
    )
    # A day's first or last candle has one neighbour, which may itself be the bad print.
    max_wick_or_body = F.expr(
        "greatest(high - greatest(open, close), least(open, close) - low, abs(close - open))"
    )
    excursion = F.when(
        gap_before.isNull() | gap_after.isNull(),
        F.least(raw_excursion, max_wick_or_body),
    ).otherwise(raw_excursion)
    return bars.select(
        "symbol",
        "session_date",
        "bucket",
        "start",
        "high",
        "low",
        "close",
        ((close - F.lag(close).over(window)) / F.sqrt(gap_before)).alias("move"),
        (
            excursion / F.sqrt(F.coalesce(F.least(gap_before, gap_after), F.lit(1)))
        ).alias("jut"),
    )


def _baseline_moves(
    moves: DataFrame, securities: DataFrame, min_moves: int
) -> DataFrame:
    """Return each symbol's ``sector`` and baseline ``usual_move``, which is at least one tick.

    A symbol with fewer than ``min_moves`` moves is marked ``thin``. It falls back to the market
    baseline scaled to its price level, or keeps its own if every symbol is thin.
    """
    is_thin = F.col("n_moves") < min_moves
    symbol_stats = stage(
        moves.groupBy("symbol").agg(
            F.count("move").alias("n_moves"),
            F.percentile_approx(F.abs("move"), 0.8, 1000).alias("quantile"),
            F.percentile_approx(F.abs("close"), 0.5, 100).alias("level"),
        ),
        share=F.percentile_approx(
            F.when(~is_thin, F.try_divide("quantile", "level")), 0.5
        ),
    )
    market_baseline = F.when(
        is_thin, F.col("level") * F.lit(symbol_stats.facts["share"])
    )
    min_baseline = F.expr("greatest(tick_size, 1e-6 * level, 1e-12)")
    baseline = F.greatest(F.coalesce(market_baseline, "quantile"), min_baseline).alias(
        "usual_move"
    )
    joined = symbol_stats.frame.join(securities, "symbol", "left")
    return joined.select("symbol", "sector", baseline, is_thin.alias("thin"))


def _with_peer_mean(scaled: Sized) -> DataFrame:
    """Add ``peers``: the mean clipped move of the rest of the sector in the same interval."""
    sector_totals = scaled.frame.groupBy("sector", "bucket").agg(
        F.sum("clipped").alias("total"), F.count("clipped").alias("n_members")
    )
    joined = balanced_join(
        scaled.frame, scaled.narrowed(sector_totals), ["sector", "bucket"], "left"
    )
    return joined.withColumn(
        "peers", F.expr("try_divide(total - clipped, n_members - 1)")
    )


def _fit_peer_regressions(moves_with_peers: DataFrame, min_moves: int) -> DataFrame:
    """Regress each symbol on its peer mean, returning correlation, slope and residual deviation."""
    covariance = F.covar_pop("clipped", "peers")
    symbol_variance = F.var_pop("clipped")
    peer_variance = F.var_pop("peers")
    slope = F.try_divide(covariance, peer_variance)
    residual_variance = F.greatest(
        symbol_variance - slope * covariance, F.lit(_MIN_RESIDUAL_VARIANCE)
    )
    correlation = pearson(covariance, symbol_variance, peer_variance)
    return (
        moves_with_peers.where("peers IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.when(F.count("*") >= min_moves, correlation).alias("usual_correlation"),
            slope.alias("slope"),
            F.sqrt(residual_variance).alias("residual_deviation"),
        )
    )


def detect_candle_anomalies(
    bars: DataFrame,
    securities: DataFrame,
    print_threshold: float = 8.0,
    break_threshold: float = 6.0,
    min_correlation: float = 0.3,
    min_moves: int = 20,
) -> DataFrame:
    """Return anomalous candles with their ``kind`` and a ``score``; higher is more anomalous.

    * ``bad_print``: the high or low is at least ``print_threshold`` baseline moves beyond both
      neighbouring candles, so the price reverted immediately. The score is that distance.
    * ``broken_correlation``: a symbol whose correlation with the rest of its sector is at least
      ``min_correlation`` moved ``break_threshold`` or more residual standard deviations away from
      what the sector implies, and no bad print explains it. The score is that number of deviations.

    Every candle is checked. A symbol with fewer than ``min_moves`` moves is marked ``thin``: it is
    normalised by the market baseline and is not checked for correlation breaks.
    """
    moves = stage(_candle_moves(bars)).frame
    spike = F.col("spike")
    # The moves into and out of a bad print carry no information about the peers.
    is_valid_move = (
        F.greatest(spike, F.lag(spike).over(session_window())) < print_threshold
    )
    scaled = stage(
        balanced_join(moves, _baseline_moves(moves, securities, min_moves), ["symbol"])
        .selectExpr("*", "move / usual_move AS z", "jut / usual_move AS spike")
        .withColumn(
            "clipped",
            F.when(is_valid_move, clamp(F.col("z"), -_CLIP_LIMIT, _CLIP_LIMIT)),
        )
    )
    moves_with_peers = _with_peer_mean(scaled)

    is_bad_print = spike >= print_threshold
    residual_z = F.expr("abs(z - slope * peers) / residual_deviation")
    is_correlation_break = (F.col("usual_correlation") >= min_correlation) & (
        residual_z >= break_threshold
    )
    return (
        balanced_join(
            moves_with_peers,
            _fit_peer_regressions(moves_with_peers, min_moves),
            ["symbol"],
            "left",
        )
        .where(is_bad_print | is_correlation_break)
        .select(
            "symbol",
            "start",
            F.when(is_bad_print, "bad_print")
            .otherwise("broken_correlation")
            .alias("kind"),
            F.when(is_bad_print, spike).otherwise(residual_z).alias("score"),
            "high",
            "low",
            "close",
            "usual_move",
            "usual_correlation",
            "thin",
        )
    )
