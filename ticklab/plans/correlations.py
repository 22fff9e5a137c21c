"""Correlation queries for related contracts, sectors and the whole market."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticklab.functions.clock import HOUR_MS, MINUTE_MS, interval_start
from ticklab.operators import candles, correlation, graph, moments, pairs
from ticklab.operators.pairs import PAIR_KEY
from ticklab.operators.selection import MAIN_SESSION
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import (
    load_related_pairs,
    load_sector_members,
    load_session_closes,
    load_session_trades,
)
from ticklab.storage.scratch import stage

MIN_RETURNS = 20
"""Minimum number of returns for a correlation to be used in rankings or as a graph edge."""

_RELIABLE = f"n_returns >= {MIN_RETURNS} AND correlation IS NOT NULL"
_RELATED_STEPS = sql.paired_returns(
    sql.aligned_closes(sql.candles(60000), "underlying")
)


def _related_closes(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    closes = load_session_closes(spark, data_dir, MINUTE_MS)
    return pairs.align(closes, load_related_pairs(spark, data_dir), how)


def pair_closes_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the one-minute closes of related contracts with a full outer join."""
    start = interval_start(MINUTE_MS).alias("start")
    return _related_closes(spark, data_dir, "full").select(
        *PAIR_KEY, start, "close1", "close2"
    )


PAIR_CLOSES_ALIGNED_SQL = f"""
WITH pairs AS {sql.listed_pairs("underlying")}, closes AS {sql.candles(60000)}
SELECT sec1, sec2, start, close1, close2
FROM (SELECT sec1, sec2, start, close AS close1 FROM pairs JOIN closes ON symbol = sec1)
FULL JOIN (SELECT sec1, sec2, start, close AS close2 FROM pairs JOIN closes ON symbol = sec2)
    USING (sec1, sec2, start)
"""


def pair_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paired returns of related contracts over the minutes in which both traded."""
    start = interval_start(MINUTE_MS).alias("start")
    previous_start = interval_start(MINUTE_MS, "previous_bucket").alias(
        "previous_start"
    )
    returns = pairs.paired_returns(_related_closes(spark, data_dir))
    return returns.select(*PAIR_KEY, start, previous_start, "return1", "return2")


PAIR_RETURNS_SQL = f"""
SELECT sec1, sec2, start, previous_start, r1 AS return1, r2 AS return2
FROM {_RELATED_STEPS} WHERE previous_start IS NOT NULL
"""


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation of related contracts over 20 one-minute returns."""
    correlations = pairs.rolling_correlation(_related_closes(spark, data_dir), 20)
    return correlations.select(
        *PAIR_KEY, interval_start(MINUTE_MS).alias("start"), "correlation"
    )


ROLLING_CORRELATION_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sec1, sec2 ORDER BY start) AS n FROM {_RELATED_STEPS})
SELECT sec1, sec2, max(start) AS start, {sql.CORRELATION} AS correlation
FROM (SELECT *, unnest(range(n, n + 20)) AS window_end FROM numbered WHERE n > 1)
GROUP BY sec1, sec2, window_end HAVING count(*) = 20
"""

PROFILE_WIDTHS = (5, 10, 100, 1_000, 10_000, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS)


def correlation_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the correlation of related contracts by candle width, to help choose a width."""
    min_width = min(PROFILE_WIDTHS)
    closes = load_session_closes(spark, data_dir, min_width)
    related_pairs = load_related_pairs(spark, data_dir)
    aligned_closes = pairs.align_widths(
        closes, related_pairs, min_width, PROFILE_WIDTHS
    )
    correlations = correlation.aligned_correlations(aligned_closes, ["width"])
    return correlation.profile_by_width(
        correlation.filter_reliable(correlations, MIN_RETURNS), PROFILE_WIDTHS
    )


_PROFILE_MATCHES = sql.aligned_closes(
    sql.closes_by_width(PROFILE_WIDTHS), "underlying", "width, start"
)
CORRELATION_BY_WIDTH_SQL = f"""
SELECT width, count(correlation) AS n_pairs,
       CAST(coalesce(sum(n_returns), 0) AS BIGINT) AS n_returns,
       avg(correlation) AS mean_correlation, min(correlation) AS min_correlation,
       max(correlation) AS max_correlation
FROM (SELECT {sql.unnest_values(PROFILE_WIDTHS, "width")})
LEFT JOIN (SELECT * FROM {sql.correlations(_PROFILE_MATCHES, "sec1, sec2, width")}
           WHERE {_RELIABLE}) USING (width)
GROUP BY width
"""


def pair_return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute return means, variances, covariance and hedge ratio for sector peers."""
    closes = load_session_closes(spark, data_dir, 5 * MINUTE_MS)
    summaries = correlation.segment_summaries(
        closes, load_sector_members(spark, data_dir)
    )
    return moments.describe_pairs(
        moments.merge_summaries(summaries, PAIR_KEY), PAIR_KEY
    )


PAIR_RETURN_MOMENTS_SQL = f"""
SELECT sec1, sec2, count(*) AS n_returns, avg(r1) AS mean1, avg(r2) AS mean2,
       var_pop(r1) AS variance1, var_pop(r2) AS variance2, covar_pop(r1, r2) AS covariance,
       CASE WHEN min(r2) < max(r2) THEN covariance / variance2 END AS hedge_ratio
FROM {sql.paired_returns(sql.aligned_closes(sql.candles(300000), "sector"))} WHERE p1 IS NOT NULL
GROUP BY sec1, sec2 HAVING NOT bool_or(p1 = 0 OR p2 = 0)
"""


def _correlations_by_shift(
    spark: SparkSession, data_dir: str, shifts: Sequence[int], every_pair: bool
) -> DataFrame:
    closes = load_session_closes(spark, data_dir, MINUTE_MS)
    members = load_sector_members(spark, data_dir)
    required_symbols = members.select("symbol") if every_pair else None
    summaries = correlation.segment_summaries(closes, members, shifts, required_symbols)
    return correlation.correlations(summaries, ["shift"])


def _correlations_by_shift_sql(shifts: tuple[int, ...]) -> str:
    pair_shifts_sql = f"(SELECT *, {sql.unnest_values(shifts, 'shift', 'INT')} FROM {sql.listed_pairs('sector')})"
    aligned_closes_sql = f"""(WITH closes AS {sql.candles(60000)}
        SELECT sec1, sec2, shift, a.start, a.close AS c1, b.close AS c2
        FROM {pair_shifts_sql} JOIN closes a ON a.symbol = sec1
        JOIN closes b ON b.symbol = sec2 AND b.start = a.start + to_minutes(shift))"""
    return f"""SELECT sec1, sec2, shift, correlation, coalesce(n_returns, 0) AS n_returns
        FROM {pair_shifts_sql} LEFT JOIN {sql.correlations(aligned_closes_sql, "sec1, sec2, shift")}
            USING (sec1, sec2, shift)"""


def shifted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol with its sector peers at lags of zero, one and two minutes."""
    return _correlations_by_shift(spark, data_dir, (0, 1, 2), every_pair=True)


SHIFTED_CORRELATION_SQL = _correlations_by_shift_sql((0, 1, 2))


def lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the leading symbol and its lead in minutes for each pair within a sector."""
    lagged_correlations = _correlations_by_shift(
        spark, data_dir, range(-2, 3), every_pair=False
    )
    return correlation.strongest_shifts(
        correlation.filter_reliable(lagged_correlations, MIN_RETURNS)
    )


LEAD_LAG_SQL = f"""
SELECT *, CASE WHEN shift > 0 THEN sec1 WHEN shift < 0 THEN sec2 END AS leader
FROM ({_correlations_by_shift_sql((-2, -1, 0, 1, 2))}) WHERE {_RELIABLE}
QUALIFY row_number() OVER (PARTITION BY sec1, sec2
                           ORDER BY round(abs(correlation), 9) DESC, abs(shift), shift DESC) = 1
"""


def previous_tick_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-sector correlations on a regular five-minute grid of forward-filled prices."""
    bars = candles.candles(load_session_trades(spark, data_dir), [5 * MINUTE_MS])
    filled_bars = candles.fill_gaps(bars, 5 * MINUTE_MS, MAIN_SESSION.close_ms)
    return correlation.previous_tick_correlations(
        filled_bars, load_sector_members(spark, data_dir)
    )


PREVIOUS_TICK_CORRELATION_SQL = f"""
WITH closes AS (SELECT *, CAST(start AS DATE) AS day FROM {sql.candles(300000)}),
slots AS (
    SELECT symbol, day, day + INTERVAL 10 HOUR + to_minutes(5 * unnest(range(97))) AS start
    FROM (SELECT DISTINCT symbol, day FROM closes)),
levels AS (
    SELECT s.*, close
    FROM slots s ASOF JOIN closes c ON s.symbol = c.symbol AND s.day = c.day AND s.start >= c.start)
SELECT sec1, sec2, {sql.CORRELATION} AS correlation, count(*) AS n_returns
FROM {sql.paired_returns(sql.aligned_closes("levels", "sector"), "sec1, sec2, day")}
WHERE p1 <> 0 AND p2 <> 0 GROUP BY sec1, sec2
"""

MARKET_WIDTHS = (5 * MINUTE_MS, HOUR_MS)


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute and hourly return correlations for every pair of traded symbols."""
    states = candles.candle_states(load_session_trades(spark, data_dir), MARKET_WIDTHS)
    summaries = correlation.segment_summaries(candles.closes_from_states(states))
    return correlation.correlations(summaries, ["width"])


MARKET_CORRELATION_SQL = f"""
WITH closes AS {sql.closes_by_width(MARKET_WIDTHS)},
traded AS (SELECT DISTINCT width, symbol FROM closes)
SELECT sec1, sec2, width, correlation, coalesce(n_returns, 0) AS n_returns
FROM (SELECT width, a.symbol AS sec1, b.symbol AS sec2
      FROM traded a JOIN traded b USING (width) WHERE a.symbol < b.symbol)
LEFT JOIN {sql.correlations(sql.aligned_closes("closes", same="width, start"), "sec1, sec2, width")}
    USING (sec1, sec2, width)
"""


def _reliable_market_correlations(closes: DataFrame) -> DataFrame:
    correlations = correlation.correlations(correlation.segment_summaries(closes))
    return correlation.filter_reliable(correlations, MIN_RETURNS)


RELIABLE_CORRELATIONS_SQL = f"""
SELECT * FROM {sql.correlations(sql.aligned_closes(sql.candles(300000)))} WHERE {_RELIABLE}
"""


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five peers across the market by five-minute return correlation."""
    closes = load_session_closes(spark, data_dir, 5 * MINUTE_MS)
    return correlation.top_peers(_reliable_market_correlations(closes), 5)


TOP_CORRELATED_PEERS_SQL = f"""
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)
            AS INT) AS place,
       peer, correlation, n_returns
FROM (SELECT *, unnest([sec1, sec2]) AS symbol, unnest([sec2, sec1]) AS peer
      FROM ({RELIABLE_CORRELATIONS_SQL}))
QUALIFY place <= 5
"""


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components, using correlations of at least 0.7 as edges."""
    closes = stage(load_session_closes(spark, data_dir, 5 * MINUTE_MS)).frame
    edges = _reliable_market_correlations(closes).where(
        correlation.rounded_correlation() >= 0.7
    )
    return graph.connected_components(closes.select("symbol").distinct(), edges)


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([sec1, sec2]) AS a, unnest([sec2, sec1]) AS b
    FROM ({RELIABLE_CORRELATIONS_SQL}) WHERE round(correlation, 9) >= 0.7),
reached(symbol, other) AS (
    SELECT symbol, symbol FROM {sql.SESSION_TRADES}
    UNION SELECT symbol, b FROM reached JOIN links ON a = other)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size FROM reached GROUP BY symbol
"""


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the correlation graph's maximum spanning forest."""
    closes = load_session_closes(spark, data_dir, 5 * MINUTE_MS)
    return graph.spanning_forest(_reliable_market_correlations(closes)).edges
