"""Streaming jobs. Each query replays a whole table through a new job and returns its final rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import HOUR_MS, MINUTE_MS
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.matrix.cells import matrix, vector
from ticklab.operators.selection import Selection
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import load_related_pairs
from ticklab.plans.tape import TAPE_CANDLES_SQL
from ticklab.sources.tables import load
from ticklab.storage.scratch import scratch_path
from ticklab.streaming.candles import ClosedCandles, LiveCandles, TapeCandles
from ticklab.streaming.correlation import LiveCorrelations
from ticklab.streaming.matrix import LiveProduct
from ticklab.streaming.replay import replay_rows, replay_tape
from ticklab.streaming.trades import DistinctTrades, PriceBoard

BATCHES = 3


def stream_tape_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update five-minute session candles incrementally as tape files arrive in a folder."""
    selection = Selection(date_from=19000101, date_to=20200101)
    job = TapeCandles(
        spark, scratch_path(spark, "tape-candles"), [5 * MINUTE_MS], selection
    )
    replay_tape(job, load(spark, data_dir, "tape_lines"), BATCHES)
    return job.read().select("symbol", "start", *PRICE_COLUMNS)


STREAM_TAPE_CANDLES_SQL = TAPE_CANDLES_SQL

LIVE_WIDTHS = (MINUTE_MS, 7 * MINUTE_MS, HOUR_MS)


def stream_multi_width_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain 1-, 7- and 60-minute session candles, updating them for out-of-order trades."""
    job = LiveCandles(spark, scratch_path(spark, "live-candles"), LIVE_WIDTHS)
    replay_rows(job, load(spark, data_dir, "deals"), BATCHES)
    return job.read().select("symbol", "width_ms", "start", *PRICE_COLUMNS)


STREAM_MULTI_WIDTH_CANDLES_SQL = f"""
SELECT symbol, width_ms, {sql.start("width_ms", sql.SESSION_START)} AS start, {sql.OHLC}
FROM (SELECT *, {sql.unnest_values(LIVE_WIDTHS, "width_ms")} FROM {sql.SESSION_TRADES}) GROUP BY ALL
"""


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each one-minute candle once, dropping trades that arrive over ten minutes late."""
    job = ClosedCandles(
        spark, scratch_path(spark, "closed-candles"), MINUTE_MS, 10 * MINUTE_MS
    )
    replay_rows(job, load(spark, data_dir, "deals"), BATCHES)
    job.close_all()
    return job.read().select("symbol", "start", *PRICE_COLUMNS)


STREAM_CLOSED_CANDLES_SQL = f"""
SELECT symbol, {sql.start(60000)} AS start, {sql.OHLC}
FROM {sql.SESSION_TRADES} WHERE received_at <= moment + INTERVAL 10 MINUTE GROUP BY ALL
"""


def stream_deal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, including resent messages, into an append-only trade table."""
    job = DistinctTrades(spark, scratch_path(spark, "distinct-trades"))
    replay_rows(job, load(spark, data_dir, "deals"), BATCHES)
    return job.read()


STREAM_DEAL_DEDUP_SQL = f"""
SELECT deal_id, symbol, moment, price, min(received_at) AS first_received_at
FROM deals WHERE {sql.IS_VALID_TRADE} GROUP BY ALL
"""


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's last trade and the open, high and low of its latest trading day."""
    job = PriceBoard(spark, scratch_path(spark, "price-board"))
    replay_rows(job, load(spark, data_dir, "deals"), BATCHES)
    return job.read()


STREAM_LAST_PRICE_SQL = f"""
SELECT symbol, last_moment AS moment, last_id AS deal_id, close AS price, open AS day_open,
       high AS day_high, low AS day_low
FROM (SELECT symbol, CAST(moment AS DATE) AS day, {sql.OHLC}, max(moment) AS last_moment,
             last(deal_id ORDER BY moment, deal_id) AS last_id
      FROM deals WHERE {sql.IS_VALID_TRADE} GROUP BY ALL)
QUALIFY day = max(day) OVER (PARTITION BY symbol)
"""


def stream_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily correlations of related contracts' one-minute returns from the feed."""
    root = scratch_path(spark, "live-correlations")
    job = LiveCorrelations(spark, root, load_related_pairs(spark, data_dir), MINUTE_MS)
    replay_rows(job, load(spark, data_dir, "deals"), BATCHES)
    return job.read()


STREAM_PAIR_CORRELATION_SQL = f"""
WITH closes AS (SELECT *, CAST(start AS DATE) AS session_date FROM {sql.candles(60000)})
SELECT * FROM {sql.correlations(sql.aligned_closes("closes", "underlying"), "sec1, sec2, session_date")}
"""


def stream_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the product of matrix A and vector V as A's cell changes arrive out of order."""
    cells = load(spark, data_dir, "matrix_cells")
    root = scratch_path(spark, "live-product")
    job = LiveProduct(spark, root, matrix(cells, "A"), vector(cells, "V"))
    replay_rows(
        job, load(spark, data_dir, "matrix_changes"), BATCHES, order=F.hash("change_id")
    )
    return job.read()


STREAM_MATRIX_PRODUCT_SQL = (
    f"SELECT * FROM {sql.multiply_by_vector(sql.UPDATED_MATRIX)}"
)
