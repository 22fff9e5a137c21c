"""Per-symbol returns and technical indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, interval_start
from ticklab.operators import indicators
from ticklab.operators.candles import candles
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import (
    load_valid_trades,
    load_session_closes,
    load_session_trades,
)


def candle_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time gap and simple return between each symbol's consecutive one-second closes."""
    return indicators.with_returns(
        load_session_closes(spark, data_dir, SECOND_MS)
    ).select(
        "symbol",
        interval_start(SECOND_MS).alias("start"),
        "close",
        (F.expr("bucket - previous_bucket") * SECOND_MS).alias("gap_ms"),
        "simple_return",
    )


CANDLE_RETURNS_SQL = f"""
SELECT symbol, start, close, epoch_ms(start) - epoch_ms(lag(start) OVER w) AS gap_ms,
       (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS simple_return
FROM {sql.candles(1000)} WINDOW w AS (PARTITION BY symbol ORDER BY start)
"""


def candle_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands on one-minute closes (20 periods, two standard deviations)."""
    bands = indicators.moving_bands(
        load_session_closes(spark, data_dir, MINUTE_MS), 20, 2.0
    )
    start = interval_start(MINUTE_MS).alias("start")
    return bands.select(
        "symbol", start, "close", "moving_mean", "lower_band", "upper_band"
    )


CANDLE_MOVING_BANDS_SQL = f"""
SELECT symbol, start, close, CASE WHEN len(recent) = 20 THEN list_avg(recent) END AS moving_mean,
       moving_mean - 2 * list_stddev_pop(recent) AS lower_band,
       moving_mean + 2 * list_stddev_pop(recent) AS upper_band
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY start ROWS 19 PRECEDING) AS recent
      FROM {sql.candles(60000)})
"""


def candle_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-period exponential moving averages of each symbol's one-minute closes."""
    alphas = {"ema_fast": 2 / 13, "ema_slow": 2 / 27}
    emas = indicators.exponential_averages(
        load_session_closes(spark, data_dir, MINUTE_MS), alphas
    )
    return emas.select(
        "symbol", interval_start(MINUTE_MS).alias("start"), "close", *alphas
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and max drawdown from one-minute closes."""
    return indicators.realized_volatility(
        candles(load_session_trades(spark, data_dir), [MINUTE_MS])
    )


REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, session_date, count(r) AS n_returns, sqrt(sum(r * r)) AS volatility,
       max((peak - close) / peak) FILTER (peak > 0) AS max_drawdown
FROM (SELECT symbol, CAST(start AS DATE) AS session_date, close, max(close) OVER w AS peak,
             (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS r
      FROM {sql.candles(60000)}
      WINDOW w AS (PARTITION BY symbol, CAST(start AS DATE) ORDER BY start))
GROUP BY ALL
"""


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily volatility from five-minute OHLC prices across all hours."""
    return indicators.range_volatility(
        candles(load_valid_trades(spark, data_dir), [5 * MINUTE_MS])
    )


RANGE_VOLATILITY_SQL = f"""
SELECT symbol, CAST(start AS DATE) AS session_date, count(*) AS n_candles,
       sqrt(sum(ln(high / low) ** 2) / ln(16)) AS parkinson,
       sqrt(sum(ln(high / low) ** 2 / 2 - (ln(4) - 1) * ln(close / open) ** 2)) AS garman_klass
FROM {sql.candles(300000, f"(SELECT * FROM deals WHERE {sql.IS_VALID_TRADE})")} WHERE low > 0 GROUP BY ALL
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols per trading hour by absolute open-to-close return."""
    return indicators.top_movers(
        candles(load_session_trades(spark, data_dir), [HOUR_MS]), 10
    )


TOP_MOVERS_SQL = f"""
SELECT start,
       CAST(row_number() OVER (PARTITION BY start ORDER BY abs(move) DESC, symbol) AS INT) AS place,
       symbol, open, close, move
FROM (SELECT *, (close - open) / open AS move FROM {sql.candles(3600000)} WHERE open > 0)
QUALIFY place <= 10
"""
