"""Per-symbol returns and technical indicators, computed from closes or candles."""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklab.functions.numeric import relative_change
from ticklab.operators import series
from ticklab.operators.candles import session_window
from ticklab.operators.series import SEGMENT_SPAN


def with_returns(closes: DataFrame, span: int = SEGMENT_SPAN) -> DataFrame:
    """Add ``previous_bucket`` and the ``simple_return`` since that bucket, across gaps and days."""
    return (
        series.with_previous(closes, ["symbol"], ["bucket", "close"], span=span)
        .withColumn("simple_return", relative_change("close", "previous_close"))
        .drop("previous_close")
    )


def returns(closes: DataFrame) -> DataFrame:
    """Compute non-null returns as ``symbol``, ``bucket`` (the end of the period) and ``r``."""
    all_returns = with_returns(closes).selectExpr(
        "symbol", "bucket", "simple_return AS r"
    )
    return all_returns.where("r IS NOT NULL")


def moving_bands(
    closes: DataFrame,
    window_size: int = 20,
    n_stddevs: float = 2.0,
    span: int = SEGMENT_SPAN,
) -> DataFrame:
    """Add the moving average of the last ``window_size`` closes and its Bollinger Bands.

    The bands are ``n_stddevs`` population standard deviations from the mean. All three columns are
    null until the window is full.
    """

    def with_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_window = window.rowsBetween(1 - window_size, 0)
        oldest_close = F.lag("close", window_size - 1).over(window)
        return df.withColumns(
            {
                "moving_mean": F.when(
                    oldest_close.isNotNull(), F.avg("close").over(rolling_window)
                ),
                "reach": F.stddev_pop("close").over(rolling_window) * n_stddevs,
            }
        )

    return (
        series.with_lookback(
            closes, ["symbol"], max(window_size - 1, 1), with_rolling_stats, span=span
        )
        .selectExpr(
            "*",
            "moving_mean - reach AS lower_band",
            "moving_mean + reach AS upper_band",
        )
        .drop("reach")
    )


def _smooth_segments(
    batches: Iterator[pd.DataFrame], weights: Mapping[str, float]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for segment in batch.itertuples():
            columns = {
                "symbol": segment.symbol,
                "bucket": segment.buckets,
                "close": segment.values,
            }
            for (name, alpha), prior_state in zip(weights.items(), segment.seeds):
                seed = (
                    alpha * prior_state
                    + (1 - alpha) ** segment.n_before * segment.first_value
                )
                seeded_values = pd.Series(np.concatenate([[seed], segment.values]))
                columns[name] = (
                    seeded_values.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
                )
            yield pd.DataFrame(columns)


def exponential_averages(
    closes: DataFrame, weights: Mapping[str, float], span: int = SEGMENT_SPAN
) -> DataFrame:
    """Add exponential moving averages over each symbol's full history.

    ``weights`` maps each new column to its smoothing factor (alpha). An average starts at the
    symbol's first close. Each segment is seeded with the exact contribution of all earlier ones.
    """
    segments = series.pack_segments(
        series.with_segment(closes, span), ["symbol"], "close"
    )
    decays = [1 - alpha for alpha in weights.values()]
    ema_schema = ", ".join(f"{name} double" for name in weights)
    return series.with_recurrence_seeds(segments, ["symbol"], decays).mapInPandas(
        partial(_smooth_segments, weights=dict(weights)),
        f"symbol string, bucket bigint, close double, {ema_schema}",
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute volatility (root of summed squared returns) and max drawdown per symbol and date."""
    window = session_window()
    return (
        bars.withColumns(
            {
                "previous": F.lag("close").over(window),
                "peak": F.max("close").over(window),
            }
        )
        .withColumn("r", relative_change("close", "previous"))
        .groupBy("symbol", "session_date")
        .agg(
            F.count("r").alias("n_returns"),
            F.expr("sqrt(sum(r * r)) AS volatility"),
            F.expr(
                "max(try_divide(peak - close, peak)) FILTER (WHERE peak > 0) AS max_drawdown"
            ),
        )
    )


def range_volatility(bars: DataFrame) -> DataFrame:
    """Estimate range-based volatility per symbol and date.

    The Parkinson (1980) and Garman-Klass (1980) estimators also capture price moves that reverse
    within a candle. They use log prices, so only candles with a positive low are included.
    """
    log_range = F.expr("ln(high) - ln(low)")
    log_return = F.expr("ln(close) - ln(open)")
    sum_sq_ranges = F.sum(log_range * log_range)
    sum_sq_returns = F.sum(log_return * log_return)
    return (
        bars.where("low > 0")
        .groupBy("symbol", "session_date")
        .agg(
            F.count("*").alias("n_candles"),
            F.sqrt(sum_sq_ranges / (4 * math.log(2))).alias("parkinson"),
            F.sqrt(sum_sq_ranges / 2 - sum_sq_returns * (2 * math.log(2) - 1)).alias(
                "garman_klass"
            ),
        )
    )


def top_movers(bars: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` candles per interval by absolute open-to-close return.

    Only candles with a positive open are ranked.
    """
    rank_window = Window.partitionBy("start").orderBy(F.abs("move").desc(), "symbol")
    return (
        bars.where("open > 0")
        .withColumn("move", relative_change("close", "open"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("start", "place", "symbol", "open", "close", "move")
    )
