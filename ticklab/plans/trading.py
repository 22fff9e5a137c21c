"""Trading research: continuous contracts, a pairs strategy and the price impact of trades."""

from pyspark.sql import DataFrame, SparkSession

from ticklab.jobs import trading as jobs
from ticklab.operators.impact import DEFAULT_HORIZONS, price_impact
from ticklab.operators.trades import latest_versions
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import load_valid_trades, load_sector_members
from ticklab.sources.tables import load
from ticklab.storage.scratch import scratch_path


def continuous_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build back-adjusted five-minute candles from each underlying's most traded contract."""
    deals, securities = (
        load(spark, data_dir, name) for name in ("deals", "securities")
    )
    return jobs.build_continuous_contracts(
        deals, securities, scratch_path(spark, "continuous")
    )


CONTINUOUS_CONTRACT_JOB_SQL = f"""
WITH trades AS (
    SELECT *, CAST(moment AS DATE) AS day
    FROM {sql.latest_versions("volume")} JOIN securities USING (symbol)
    WHERE {sql.IN_SESSION} AND underlying IS NOT NULL),
daily AS (
    SELECT underlying, symbol, day, coalesce(sum(volume) FILTER (volume > 0), 0) AS lots,
           {sql.CLOSE}
    FROM trades GROUP BY ALL),
active AS (
    SELECT underlying, day, lag(leader) OVER w AS symbol, lag(leader, 2) OVER w AS old_symbol
    FROM (SELECT underlying, day, first(symbol ORDER BY lots DESC, symbol) AS leader
          FROM daily GROUP BY ALL)
    WINDOW w AS (PARTITION BY underlying ORDER BY day)),
rolls AS (
    SELECT a.underlying, a.day, n.close - o.close AS gap
    FROM (SELECT * FROM active WHERE symbol <> old_symbol) a
    ASOF JOIN daily n ON n.symbol = a.symbol AND n.day < a.day
    ASOF JOIN daily o ON o.symbol = a.old_symbol AND o.day < a.day),
adjusted AS (
    SELECT *, (SELECT coalesce(sum(gap), 0) FROM rolls r
               WHERE r.underlying = a.underlying AND r.day > a.day) AS adjustment
    FROM active a)
SELECT underlying, start, a.symbol, open + adjustment AS open, high + adjustment AS high,
       low + adjustment AS low, close + adjustment AS close, adjustment
FROM {sql.candles(300000, "trades")} c
JOIN adjusted a ON a.symbol = c.symbol AND a.day = CAST(start AS DATE)
"""


def pairs_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest spread trading on previously correlated sector pairs and return the positions."""
    deals = load(spark, data_dir, "deals")
    members = load_sector_members(spark, data_dir)
    return jobs.backtest_pairs(deals, members, scratch_path(spark, "backtest"))


def trade_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price impact per symbol and day at 1-second, 1-minute and 5-minute horizons."""
    return price_impact(
        latest_versions(load_valid_trades(spark, data_dir), ["volume", "direction"])
    )


TRADE_PRICE_IMPACT_SQL = f"""
WITH trades AS (
    SELECT *, CAST(moment AS DATE) AS trade_date FROM {sql.latest_versions("volume", "direction")}),
instants AS (SELECT symbol, trade_date, moment, {sql.CLOSE} FROM trades GROUP BY ALL),
measured AS (
    SELECT *, moment + to_milliseconds(horizon_ms) AS deadline
    FROM (SELECT *, if(direction IN ('B', 'b'), 1, -1) AS side,
                 {sql.unnest_values(DEFAULT_HORIZONS, "horizon_ms")}
          FROM trades WHERE volume > 0 AND direction IN ('B', 'b', 'S', 's'))),
moves AS (
    SELECT m.symbol, m.trade_date, horizon_ms, volume AS lots, side * (close - price) AS move
    FROM measured m ASOF JOIN instants i
      ON i.symbol = m.symbol AND i.trade_date = m.trade_date AND i.moment <= m.deadline)
SELECT symbol, trade_date, horizon_ms, count(*) AS n_trades, CAST(sum(lots) AS BIGINT) AS volume,
       count(*) FILTER (move > 0) AS n_with, count(*) FILTER (move < 0) AS n_against,
       sum(move * lots) / sum(lots) AS impact
FROM moves GROUP BY ALL
"""
