"""Market-wide candle queries over the typed trade feed."""

from pyspark.sql import DataFrame, SparkSession

from ticklab.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.jobs.runs import build_runs
from ticklab.operators import candles, estimates
from ticklab.operators.selection import MAIN_SESSION, Selection
from ticklab.operators.trades import latest_versions, filter_usable
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import load_session_trades
from ticklab.sources.tables import load
from ticklab.storage.scratch import scratch_path


def session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seven-minute candles with buckets anchored at each day's session open."""
    selection = Selection(date_from=19000101, date_to=20200101)
    trades = selection.apply(filter_usable(load(spark, data_dir, "deals")))
    bars = candles.candles(trades, [7 * MINUTE_MS], selection.grid("session"))
    return bars.select(
        "symbol", "width_ms", "session_date", "bucket", "start", *PRICE_COLUMNS
    )


SESSION_CANDLES_SQL = f"""
SELECT symbol, CAST(420000 AS BIGINT) AS width_ms, CAST(moment AS DATE) AS session_date,
       {sql.bucket(420000, sql.SESSION_START)} AS bucket,
       {sql.start(420000, sql.SESSION_START)} AS start, {sql.OHLC}
FROM {sql.SESSION_TRADES} WHERE {sql.IN_DEFAULT_DATE_RANGE} GROUP BY ALL
"""

GLOBAL_WIDTHS = (SECOND_MS, 7 * MINUTE_MS, 2 * DAY_MS)


def global_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles of three widths, bucketed before and after one anchor with no daily reset."""
    grid = Selection(date_from=20110111).grid("global")
    bars = candles.candles(load_session_trades(spark, data_dir), GLOBAL_WIDTHS, grid)
    return bars.select("symbol", "width_ms", "bucket", "start", *PRICE_COLUMNS)


GLOBAL_CANDLES_SQL = f"""
SELECT symbol, width_ms, {sql.bucket("width_ms", "anchor")} AS bucket,
       {sql.start("width_ms", "anchor")} AS start, {sql.OHLC}
FROM (SELECT *, TIMESTAMP '2011-01-11 10:00:00' AS anchor,
             {sql.unnest_values(GLOBAL_WIDTHS, "width_ms")}
      FROM {sql.SESSION_TRADES})
GROUP BY ALL
"""


def volume_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute candles with volumes, VWAP and open interest from deduplicated trades."""
    valid_trades = filter_usable(load(spark, data_dir, "deals"))
    trades = MAIN_SESSION.apply(
        latest_versions(valid_trades, ["volume", "open_pos", "direction"])
    )
    metric_columns = (
        "n_trades",
        "volume",
        "buy_volume",
        "sell_volume",
        "vwap",
        "open_pos",
    )
    bars = candles.volume_candles(trades, 5 * MINUTE_MS)
    return bars.select("symbol", "start", *PRICE_COLUMNS, *metric_columns)


VOLUME_CANDLES_SQL = f"""
SELECT symbol, {sql.start(300000)} AS start, {sql.OHLC}, count(*) AS n_trades,
       CAST(coalesce(sum(lots), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(lots) FILTER (direction IN ('B', 'b')), 0) AS BIGINT) AS buy_volume,
       CAST(coalesce(sum(lots) FILTER (direction IN ('S', 's')), 0) AS BIGINT) AS sell_volume,
       sum(price * lots) / sum(lots) AS vwap,
       last(open_pos ORDER BY moment, deal_id) FILTER (open_pos IS NOT NULL) AS open_pos
FROM (SELECT *, CASE WHEN volume > 0 THEN volume END AS lots
      FROM {sql.latest_versions("volume", "open_pos", "direction")} WHERE {sql.IN_SESSION})
GROUP BY ALL
"""


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forward-filled five-minute candles from each day's first trade to the session close."""
    bars = candles.candles(load_session_trades(spark, data_dir), [5 * MINUTE_MS])
    filled_bars = candles.fill_gaps(bars, 5 * MINUTE_MS, MAIN_SESSION.close_ms)
    return filled_bars.drop("session_date", "bucket")


GAP_FILLED_CANDLES_SQL = f"""
WITH bars AS {sql.candles(300000)},
slots AS (
    SELECT symbol,
           unnest(generate_series(min(start), day + INTERVAL 18 HOUR, INTERVAL 5 MINUTE)) AS slot
    FROM (SELECT *, CAST(start AS DATE) AS day FROM bars) GROUP BY symbol, day)
SELECT s.symbol, slot AS start, if(slot = b.start, open, close) AS open,
       if(slot = b.start, high, close) AS high, if(slot = b.start, low, close) AS low,
       close, slot = b.start AS traded
FROM slots s ASOF JOIN bars b ON s.symbol = b.symbol AND slot >= b.start
"""


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one candle per symbol and session, with the overnight gap and the daily return."""
    return candles.daily_candles(load_session_trades(spark, data_dir))


DAILY_CANDLES_SQL = f"""
SELECT *, (open - previous_close) / nullif(previous_close, 0) AS overnight_gap,
       (close - previous_close) / nullif(previous_close, 0) AS day_return
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY session_date) AS previous_close
      FROM (SELECT symbol, CAST(moment AS DATE) AS session_date, {sql.OHLC}
            FROM {sql.SESSION_TRADES} GROUP BY ALL))
"""


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's full trade history into volume bars of about 500 lots."""
    trades = latest_versions(filter_usable(load(spark, data_dir, "deals")), ["volume"])
    return candles.volume_bars(trades, 500)


VOLUME_BARS_SQL = f"""
SELECT symbol, bar, min(moment) AS first_moment, max(moment) AS last_moment, {sql.OHLC},
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_trades
FROM (SELECT *, CAST((sum(volume) OVER (PARTITION BY symbol ORDER BY moment, deal_id) - volume)
                     // 500 AS BIGINT) AS bar
      FROM {sql.latest_versions("volume")} WHERE volume > 0)
GROUP BY ALL
"""


def candle_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles for each valid run configuration; invalid ones are rejected with a reason."""
    trades = load(spark, data_dir, "deals")
    run_configs = load(spark, data_dir, "candle_runs")
    return build_runs(trades, run_configs, scratch_path(spark, "runs")).output


CANDLE_RUNS_JOB_SQL = f"""
WITH runs AS (
    SELECT run_id, width_ms, coalesce(symbol_pattern, '.*') AS pattern,
           coalesce(anchor, 'session') AS grid,
           try_strptime(CAST(coalesce(date_from, 19000101) AS VARCHAR), '%Y%m%d') AS first_day,
           try_strptime(CAST(coalesce(date_to, 20200101) AS VARCHAR), '%Y%m%d') AS last_day,
           CAST(try_strptime(printf('%04d', coalesce(time_from, 1000)), '%H%M') AS TIME) AS opens,
           CAST(try_strptime(printf('%04d', coalesce(time_to, 1800)), '%H%M') AS TIME) AS closes
    FROM candle_runs),
chosen AS (
    SELECT * FROM runs JOIN (SELECT DISTINCT symbol FROM deals)
        ON try(regexp_full_match(symbol, pattern))
    WHERE width_ms >= 1 AND grid IN ('session', 'global')),
trades AS (
    SELECT *, CAST(if(grid = 'global', first_day, moment) AS DATE) + opens AS origin
    FROM chosen JOIN deals USING (symbol)
    WHERE {sql.IS_VALID_TRADE} AND CAST(moment AS DATE) BETWEEN first_day AND last_day
      AND CAST(moment AS TIME) BETWEEN opens AND closes)
SELECT run_id, symbol, {sql.start("width_ms", "origin")} AS start, {sql.OHLC}
FROM trades GROUP BY ALL
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily price range using quantiles, which are robust to outliers."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return estimates.price_quantiles(load_session_trades(spark, data_dir), quantiles)


def approx_candle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candle count per symbol at five widths, to size a run in advance."""
    widths = (5, 10, SECOND_MS, MINUTE_MS, 5 * MINUTE_MS)
    return estimates.estimate_candle_counts(
        load_session_trades(spark, data_dir), widths
    )
