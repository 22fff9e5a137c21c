"""Incrementally maintained tables. Each query backfills a new table and returns its rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticklab.functions.clock import HOUR_MS, MINUTE_MS, timestamp_ntz_literal
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.jobs import candle_store
from ticklab.jobs.correlation_history import CorrelationHistory
from ticklab.jobs.product_store import ProductStore
from ticklab.jobs.trade_store import TradeStore
from ticklab.operators.audits import audit_deliveries
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import load_matrices, load_sector_members, load_session_trades
from ticklab.sources.tables import load
from ticklab.storage.scratch import scratch_path

BACKFILL_DAYS = 5
"""Days per backfill commit (one trading week). The daily job commits one day at a time."""


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate and late messages and the earliest trade date per delivery day."""
    return audit_deliveries(load(spark, data_dir, "deals"), 10 * MINUTE_MS)


FEED_DELIVERY_AUDIT_SQL = f"""
SELECT delivery, count(*) AS n_messages, count(*) - count(trade_date) AS n_unusable,
       count(trade_date) - count(DISTINCT deal_id) FILTER ({sql.IS_VALID_TRADE}) AS n_repeats,
       count(trade_date) FILTER (received_at > moment + INTERVAL 10 MINUTE) AS n_late,
       count(*) FILTER (trade_date < delivery) AS n_backdated, min(trade_date) AS first_trade_date
FROM (SELECT *, CAST(received_at AS DATE) AS delivery,
             CASE WHEN {sql.IS_VALID_TRADE} THEN CAST(moment AS DATE) END AS trade_date FROM deals)
GROUP BY delivery
"""


def deals_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily deliveries and return the latest version of each trade."""
    store = TradeStore(spark, scratch_path(spark, "trade-store"))
    store.upsert(load(spark, data_dir, "deals"), BACKFILL_DAYS)
    return store.read()


DEALS_LATEST_UPSERT_SQL = f"""
SELECT deal_id, symbol, moment, price, volume, received_at, first_received_at, n_messages
FROM {sql.latest_versions("volume")}
JOIN (SELECT deal_id, min(received_at) AS first_received_at, count(*) AS n_messages
      FROM deals WHERE {sql.IS_VALID_TRADE} GROUP BY deal_id) USING (deal_id)
"""


def candle_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all daily deliveries into one-minute candles. Late trades update earlier days."""
    store = candle_store.CandleStore(
        spark, scratch_path(spark, "candle-store"), MINUTE_MS
    )
    store.merge(load(spark, data_dir, "deals"), BACKFILL_DAYS)
    return store.read().select(
        "symbol", "start", *PRICE_COLUMNS, "n_deliveries", "last_delivery"
    )


CANDLE_STORE_MERGE_SQL = f"""
SELECT symbol, {sql.start(60000)} AS start, {sql.OHLC},
       count(DISTINCT CAST(received_at AS DATE)) AS n_deliveries,
       CAST(max(received_at) AS DATE) AS last_delivery
FROM {sql.SESSION_TRADES} GROUP BY ALL
"""

FIRST_BUILD_BEFORE = dt.datetime(2011, 1, 20)


def candle_store_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate one-minute candles with messages received since 2011-01-20 and return the diff."""
    deals = load(spark, data_dir, "deals")
    store = candle_store.RestatedCandleStore(
        spark, scratch_path(spark, "restated"), MINUTE_MS
    )
    store.restate(deals, received_before=FIRST_BUILD_BEFORE)
    initial_version = store.table.version
    store.restate(
        deals.where(deals.received_at >= timestamp_ntz_literal(FIRST_BUILD_BEFORE))
    )
    return store.changes_since(initial_version)


def _build_candles_sql(where: str) -> str:
    trades_sql = (
        f"(SELECT * FROM {sql.latest_versions(where=where)} WHERE {sql.IN_SESSION})"
    )
    return sql.candles(60000, trades_sql)


CANDLE_STORE_RESTATE_SQL = f"""
SELECT symbol, start,
       CASE WHEN a.open IS NULL THEN 'added' WHEN b.open IS NULL THEN 'removed'
            WHEN (a.open, a.high, a.low, a.close) = (b.open, b.high, b.low, b.close) THEN 'kept'
            ELSE 'changed' END AS status,
       b.open, b.high, b.low, b.close
FROM {_build_candles_sql(f"received_at < TIMESTAMP '{FIRST_BUILD_BEFORE}'")} a
FULL JOIN {_build_candles_sql("true")} b USING (symbol, start)
"""

ROLLUP_WIDTHS = (5 * MINUTE_MS, 15 * MINUTE_MS, HOUR_MS)


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up a stored table of one-minute candles into 5-, 15- and 60-minute candles."""
    base = scratch_path(spark, "minute-candles")
    output = scratch_path(spark, "wider-candles")
    candle_store.store_base_candles(
        load_session_trades(spark, data_dir), MINUTE_MS, base
    )
    rollup = candle_store.roll_up_stored(spark, base, MINUTE_MS, ROLLUP_WIDTHS, output)
    return rollup.selectExpr(
        "symbol", "width_ms", "start", *PRICE_COLUMNS, "n_base AS n_minutes"
    )


CANDLE_ROLLUP_SQL = f"""
SELECT symbol, width_ms, {sql.start("width_ms")} AS start, {sql.OHLC},
       count(DISTINCT date_trunc('minute', moment)) AS n_minutes
FROM (SELECT *, {sql.unnest_values(ROLLUP_WIDTHS, "width_ms")} FROM {sql.SESSION_TRADES}) GROUP BY ALL
"""


def correlation_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector pair's cumulative correlation of five-minute returns as of each day."""
    path = scratch_path(spark, "correlation-history")
    members = load_sector_members(spark, data_dir)
    history = CorrelationHistory(spark, path, members, 5 * MINUTE_MS)
    history.extend(load(spark, data_dir, "deals"), BACKFILL_DAYS)
    return history.read()


CORRELATION_DAILY_UPDATE_SQL = f"""
WITH steps AS {sql.paired_returns(sql.aligned_closes(sql.candles(300000), "sector"))}
SELECT sec1, sec2, session_date, count(p1) AS n_returns, {sql.CORRELATION} AS correlation
FROM (SELECT DISTINCT sec1, sec2, CAST(start AS DATE) AS session_date FROM steps)
JOIN steps USING (sec1, sec2) WHERE CAST(start AS DATE) <= session_date
GROUP BY sec1, sec2, session_date
"""


def matrix_product_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply A's cell changes row by row to the stored product of A and B and return the result."""
    store = ProductStore(spark, scratch_path(spark, "product-store"))
    store.initialise(*load_matrices(spark, data_dir, "AB"))
    store.apply(load(spark, data_dir, "matrix_changes"))
    return store.read_product()


MATRIX_PRODUCT_UPDATE_SQL = (
    f"SELECT * FROM {sql.product(sql.UPDATED_MATRIX, sql.matrix('B'))}"
)
