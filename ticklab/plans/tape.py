"""Queries on raw tape files. File-based jobs read files restored from ``tape_lines``."""

from pyspark.sql import DataFrame, SparkSession

from ticklab.functions.clock import MINUTE_MS
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.jobs import tape as jobs
from ticklab.jobs.tape_store import ingest
from ticklab.operators.audits import audit_tape
from ticklab.operators.selection import Selection
from ticklab.plans import sql_parts as sql
from ticklab.sinks.layout import write_table
from ticklab.sources import tape
from ticklab.sources.archive import restore_tape
from ticklab.sources.tables import load
from ticklab.storage.scratch import scratch_path


def _restore_tape_files(spark: SparkSession, data_dir: str) -> str:
    return restore_tape(
        load(spark, data_dir, "tape_lines"), scratch_path(spark, "tape")
    )


def _column_position_sql(name: str, default: int) -> str:
    index = f"list_max(list_transform(fields, lambda f, n: if(contains(f, '{name}'), n - 1, NULL)))"
    header_index = f"CASE WHEN starts_with(line_text, '#') THEN {index} END"
    return f"CAST(coalesce(last_value({header_index} IGNORE NULLS) OVER w, {default}) AS INT)"


PARSED_TAPE_SQL = rf"""
WITH placed AS (
    SELECT *, {_column_position_sql("SYMBOL", 0)} AS symbol_pos, {_column_position_sql("MOMENT", 2)} AS moment_pos,
           {_column_position_sql("ID_DEAL", 3)} AS id_pos, {_column_position_sql("PRICE_DEAL", 4)} AS price_pos
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM tape_lines)
    WINDOW w AS (PARTITION BY file_name ORDER BY line_no)),
typed AS (
    SELECT *, fields[symbol_pos + 1] AS symbol, fields[moment_pos + 1] AS m,
           fields[id_pos + 1] AS id_text, fields[price_pos + 1] AS price_text,
           try_strptime(m[1:4] || '-' || m[5:14] || '.' || m[15:17], '%Y-%m%d%H%M%S.%g') AS moment,
           try_cast(id_text AS BIGINT) AS deal_id, try_cast(price_text AS DOUBLE) AS price
    FROM placed)
SELECT *, CASE
    WHEN starts_with(line_text, '#') THEN 'header'
    WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
    WHEN symbol IS NULL OR m IS NULL OR id_text IS NULL OR price_text IS NULL THEN 'short_line'
    WHEN symbol = '' THEN 'empty_symbol'
    WHEN NOT regexp_full_match(m, '[0-9]{{17}}') OR m < '0001' OR moment IS NULL THEN 'bad_moment'
    WHEN NOT regexp_full_match(id_text, {sql.INTEGER_PATTERN}) THEN 'bad_id'
    WHEN NOT regexp_full_match(price_text, {sql.NUMBER_PATTERN}) OR NOT coalesce(isfinite(price), false)
        THEN 'bad_price'
    ELSE 'trade' END AS kind
FROM typed
"""

TAPE_TRADES_SQL = f"""
SELECT file_name, symbol, moment, deal_id, price FROM ({PARSED_TAPE_SQL}) WHERE kind = 'trade'
"""

TAPE_CANDLES_SQL = f"""
SELECT symbol, {sql.start(300000)} AS start, {sql.OHLC}
FROM ({TAPE_TRADES_SQL}) WHERE {sql.IN_DEFAULT_DATE_RANGE} AND {sql.IN_SESSION} GROUP BY ALL
"""


def session_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-symbol five-minute session candles from all tape files and return the lines."""
    source = _restore_tape_files(spark, data_dir)
    output = scratch_path(spark, "session-candles")
    return jobs.build_session_candles(spark, source, output, 5 * MINUTE_MS).output


def _format_one_decimal_sql(price: str) -> str:
    rounded_abs = f"round(CAST(CAST(abs({price}) AS VARCHAR) AS DECIMAL(38, 18)), 1)"
    return f"if(signbit({price}), '-', '') || CAST({rounded_abs} AS VARCHAR)"


SESSION_CANDLES_JOB_SQL = f"""
SELECT symbol, start, concat_ws(',', symbol, strftime(start, '%Y%m%d%H%M%S%g'),
                                {", ".join(map(_format_one_decimal_sql, PRICE_COLUMNS))}) AS candle_line
FROM ({TAPE_CANDLES_SQL})
"""


def multi_width_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5 ms and 10 ms candles for two securities, with their opening and closing trades."""
    source = _restore_tape_files(spark, data_dir)
    output = scratch_path(spark, "multi-width-candles")
    trade_columns = ("open_moment", "open_deal_id", "close_moment", "close_deal_id")
    candles = jobs.build_multi_width_candles(spark, source, output).output
    return candles.select(
        "symbol", "width_ms", "bucket", *PRICE_COLUMNS, *trade_columns
    )


MULTI_WIDTH_CANDLES_JOB_SQL = f"""
SELECT symbol, width_ms, {sql.bucket("width_ms", "TIMESTAMP '2011-01-11 10:00:00'")} AS bucket,
       {sql.OHLC},
       min(moment) AS open_moment, first(deal_id ORDER BY moment, deal_id) AS open_deal_id,
       max(moment) AS close_moment, last(deal_id ORDER BY moment, deal_id) AS close_deal_id
FROM (SELECT *, {sql.unnest_values((5, 10), "width_ms")} FROM ({TAPE_TRADES_SQL})
      WHERE symbol IN ('SRZ1', 'SPZ1')
        AND CAST(moment AS DATE) BETWEEN DATE '2011-01-11' AND DATE '2011-01-12'
        AND CAST(moment AS TIME) BETWEEN TIME '10:00:00' AND TIME '10:15:00')
GROUP BY ALL
"""


def return_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate two securities' 5 ms and 10 ms returns and write the result as text and Parquet."""
    source = _restore_tape_files(spark, data_dir)
    output = scratch_path(spark, "correlation")
    return jobs.correlate_returns(spark, source, output).output


RETURN_CORRELATION_JOB_SQL = f"""
WITH closes AS (
    SELECT width_ms AS width, symbol, bucket AS start, close FROM ({MULTI_WIDTH_CANDLES_JOB_SQL}))
SELECT sec1, sec2, width, correlation, coalesce(n_returns, 0) AS n_returns
FROM (SELECT 'SPZ1' AS sec1, 'SRZ1' AS sec2, {sql.unnest_values((5, 10), "width")})
LEFT JOIN {sql.correlations(sql.aligned_closes("closes", same="width, start"), "sec1, sec2, width")}
    USING (sec1, sec2, width)
"""


def shifted_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correlation job with the second security lagging by zero, one and two candles."""
    source = _restore_tape_files(spark, data_dir)
    output = scratch_path(spark, "shifted-correlation")
    return jobs.correlate_returns(spark, source, output, shifts=(0, 1, 2)).output


SHIFTED_CORRELATION_JOB_SQL = f"""
WITH closes AS ({MULTI_WIDTH_CANDLES_JOB_SQL}),
wanted AS (
    SELECT *, {sql.unnest_values((0, 1, 2), "shift", "INT")}
    FROM (SELECT 'SPZ1' AS sec1, 'SRZ1' AS sec2, {sql.unnest_values((5, 10), "width")})),
matches AS (
    SELECT wanted.*, a.bucket AS start, a.close AS c1, b.close AS c2
    FROM wanted JOIN closes a ON a.symbol = sec1 AND a.width_ms = width
    JOIN closes b ON b.symbol = sec2 AND b.width_ms = width AND b.bucket = a.bucket + shift)
SELECT sec1, sec2, width, shift, correlation, coalesce(n_returns, 0) AS n_returns
FROM wanted LEFT JOIN {sql.correlations("matches", "sec1, sec2, width, shift")}
    USING (sec1, sec2, width, shift)
"""


def tape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid trades from the tape files into a typed table partitioned by date."""
    return ingest(
        spark, _restore_tape_files(spark, data_dir), scratch_path(spark, "trades")
    ).output


TAPE_INGEST_SQL = (
    f"SELECT *, CAST(moment AS DATE) AS trade_date FROM ({TAPE_TRADES_SQL})"
)


def tape_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed tape lines with their file name, line number and rejection reason."""
    parsed = tape.parse_lines(load(spark, data_dir, "tape_lines"))
    return write_table(tape.select_rejects(parsed), scratch_path(spark, "rejects"))


TAPE_REJECTS_SQL = f"""
SELECT file_name, line_no, line_text, kind AS reason
FROM ({PARSED_TAPE_SQL}) WHERE kind NOT IN ('header', 'blank', 'trade')
"""


def tape_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tape file's column layout, valid and malformed line counts, and time range."""
    return audit_tape(tape.parse_lines(load(spark, data_dir, "tape_lines")))


TAPE_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'header') AS n_headers, count(*) FILTER (is_trade) AS n_valid,
       n_lines - n_blank - n_headers - n_valid AS n_malformed,
       n_valid - count(DISTINCT (symbol, moment, deal_id, price)) FILTER (is_trade) AS n_repeated,
       count(*) FILTER (is_trade AND moment < previous) AS n_out_of_order,
       min(moment) FILTER (is_trade) AS first_moment, max(moment) FILTER (is_trade) AS last_moment,
       arg_max(symbol_pos, line_no) AS symbol_pos, arg_max(moment_pos, line_no) AS moment_pos,
       arg_max(id_pos, line_no) AS id_pos, arg_max(price_pos, line_no) AS price_pos
FROM (SELECT *, kind = 'trade' AS is_trade,
             lag(moment) OVER (PARTITION BY file_name, kind ORDER BY line_no) AS previous
      FROM ({PARSED_TAPE_SQL}))
GROUP BY file_name
"""

EXTRACT_PATTERN = "SRZ1|SPZ1|[A-Z]+H1"


def deals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two sessions of selected symbols from the feed to tape files and parse them back.

    Trades with IDs too long for the tape format are read back from quarantine, so none are lost.
    """
    selection = Selection(pattern=EXTRACT_PATTERN, date_from=20110111, date_to=20110112)
    output = scratch_path(spark, "extract")
    exported_trades = jobs.extract(
        load(spark, data_dir, "deals"), output, selection
    ).output
    return exported_trades.unionByName(jobs.get_quarantined_deals(spark, output))


DEALS_EXTRACT_SQL = f"""
SELECT symbol, date_trunc('millisecond', moment) AS moment, deal_id, price
FROM {sql.SESSION_TRADES}
WHERE regexp_full_match(symbol, '{EXTRACT_PATTERN}')
  AND CAST(moment AS DATE) BETWEEN DATE '2011-01-11' AND DATE '2011-01-12'
"""
