"""Shared DuckDB SQL fragments for the queries, written for readability rather than speed."""

IS_VALID_TRADE = "symbol IS NOT NULL AND moment IS NOT NULL AND isfinite(price)"
IN_SESSION = "CAST(moment AS TIME) BETWEEN TIME '10:00:00' AND TIME '18:00:00'"
IN_DEFAULT_DATE_RANGE = (
    "CAST(moment AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2020-01-01'"
)
SESSION_TRADES = f"(SELECT * FROM deals WHERE {IS_VALID_TRADE} AND {IN_SESSION})"
SESSION_START = "(CAST(moment AS DATE) + INTERVAL 10 HOUR)"

CLOSE = "last(price ORDER BY moment, deal_id, price) AS close"
OHLC = f"""first(price ORDER BY moment, deal_id, price) AS open,
    max(price) AS high, min(price) AS low, {CLOSE}"""

INTEGER_PATTERN = "'[+-]?[0-9]{1,18}'"
NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

CORRELATION = """CASE WHEN count(p1) >= 2 AND NOT bool_or(p1 = 0 OR p2 = 0)
    AND min(r1) < max(r1) AND min(r2) < max(r2) THEN corr(r1, r2) END"""


def bucket(width: int | str, origin: str) -> str:
    """Return SQL for the bucket index of ``moment``: ``floor((moment - origin) / width)``."""
    return f"CAST(floor((epoch_ms(moment) - epoch_ms({origin})) / {width}) AS BIGINT)"


def start(
    width: int | str, origin: str = "CAST(CAST(moment AS DATE) AS TIMESTAMP)"
) -> str:
    """Return SQL for the bucket start time of ``moment``, aligned to midnight by default."""
    return f"({origin} + to_milliseconds({bucket(width, origin)} * {width}))"


def unnest_values(values: tuple[int, ...], alias: str, sql_type: str = "BIGINT") -> str:
    """Return a SELECT expression that explodes each row into one row per value."""
    return f"unnest(CAST({list(values)} AS {sql_type}[])) AS {alias}"


def candles(width: int, trades_sql: str = SESSION_TRADES) -> str:
    """Return SQL for clock-aligned candles with ``symbol``, ``start`` and OHLC prices."""
    return f"(SELECT symbol, {start(width)} AS start, {OHLC} FROM {trades_sql} GROUP BY ALL)"


def closes_by_width(widths: tuple[int, ...]) -> str:
    """Return SQL for the close prices of clock-aligned candles at each ``width``."""
    return f"""(SELECT width, symbol, {start("width")} AS start, {CLOSE}
        FROM (SELECT *, {unnest_values(widths, "width")} FROM {SESSION_TRADES}) GROUP BY ALL)"""


def returns(width: int) -> str:
    """Return SQL for each symbol's close-to-close returns ``r``, excluding undefined ones."""
    return f"""(SELECT symbol, start, (close - previous) / previous AS r
        FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY start) AS previous
              FROM {candles(width)})
        WHERE previous <> 0)"""


def grid_returns(width: int) -> str:
    """Return SQL that expands ``returns`` to a zero-filled grid of its symbols and intervals."""
    return f"""(WITH known AS {returns(width)}
        SELECT symbol, start, coalesce(r, 0) AS r
        FROM (SELECT symbol, unnest((SELECT list(DISTINCT start) FROM known)) AS start
              FROM (SELECT DISTINCT symbol FROM known))
        LEFT JOIN known USING (symbol, start))"""


def latest_versions(*tiebreakers: str, where: str = "true") -> str:
    """Return SQL that deduplicates trades, keeping the latest valid message per ``deal_id``."""
    sort_columns = ("received_at", "price", "moment", "symbol", *tiebreakers)
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return f"""(SELECT * FROM deals WHERE {IS_VALID_TRADE} AND {where}
        QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {order_by}) = 1)"""


def listed_pairs(join_key: str) -> str:
    """Return SQL for the pairs of securities with the same ``join_key`` value."""
    return f"""(SELECT a.symbol AS sec1, b.symbol AS sec2
        FROM securities a JOIN securities b ON a.{join_key} = b.{join_key} AND a.symbol < b.symbol)"""


def aligned_closes(
    closes_sql: str, group_column: str | None = None, same: str = "start"
) -> str:
    """Return SQL for each pair's closes ``c1`` and ``c2``, joined on the keys in ``same``.

    If ``group_column`` is given, only securities with the same value in it are paired.
    """
    aligned_sql = f"""(SELECT a.* EXCLUDE (symbol, close), a.symbol AS sec1, b.symbol AS sec2,
            a.close AS c1, b.close AS c2
        FROM {closes_sql} a JOIN {closes_sql} b USING ({same}) WHERE a.symbol < b.symbol)"""
    if group_column is None:
        return aligned_sql
    return f"(SELECT * FROM {aligned_sql} JOIN {listed_pairs(group_column)} USING (sec1, sec2))"


def paired_returns(aligned_sql: str, series_keys: str = "sec1, sec2") -> str:
    """Return SQL that adds the previous closes ``p1``, ``p2`` and the returns ``r1``, ``r2``."""
    return f"""(SELECT *, (c1 - p1) / nullif(p1, 0) AS r1, (c2 - p2) / nullif(p2, 0) AS r2
        FROM (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2,
                     lag(start) OVER w AS previous_start
              FROM {aligned_sql} WINDOW w AS (PARTITION BY {series_keys} ORDER BY start)))"""


def correlations(aligned_sql: str, series_keys: str = "sec1, sec2") -> str:
    """Return SQL for ``correlation`` and ``n_returns`` per series of aligned closes."""
    return f"""(SELECT {series_keys}, {CORRELATION} AS correlation, count(p1) AS n_returns
        FROM {paired_returns(aligned_sql, series_keys)} GROUP BY {series_keys})"""


def matrix(tag: str) -> str:
    """Return SQL for the nonzero cells of matrix ``tag`` in the typed ``matrix_cells`` table."""
    return f"""(SELECT i, j, max(v) AS v FROM matrix_cells WHERE tag = '{tag}' AND isfinite(v)
        GROUP BY i, j HAVING max(v) <> 0)"""


UPDATED_MATRIX = f"""(SELECT i, j, v FROM (
        SELECT * FROM (SELECT * FROM {matrix("A")}
                       UNION ALL BY NAME SELECT * FROM matrix_changes WHERE isfinite(v))
        QUALIFY row_number() OVER (
            PARTITION BY i, j ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
    WHERE v <> 0)"""


def product(left: str, right: str) -> str:
    """Return SQL for the nonzero cells of a matrix product."""
    return f"""(SELECT a.i, b.j, sum(a.v * b.v) AS v FROM {left} a JOIN {right} b ON a.j = b.i
        GROUP BY a.i, b.j HAVING sum(a.v * b.v) <> 0)"""


def multiply_by_vector(matrix_sql: str) -> str:
    """Return SQL for the product of a matrix and vector V, with the cell count per row."""
    return f"""(SELECT a.i, coalesce(sum(a.v * x.v), 0) AS v, count(*) AS n_cells
        FROM {matrix_sql} a LEFT JOIN (SELECT i, max(v) AS v FROM matrix_cells
                                 WHERE tag = 'V' AND isfinite(v) GROUP BY i) x ON a.j = x.i
        GROUP BY a.i)"""
