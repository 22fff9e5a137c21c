"""Jobs that process tape files. Each job quarantines invalid input in ``<output>/rejects``.

``partitions`` sets the number of tasks used to aggregate the trades and write the result. It does
not affect the output rows.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticklab.functions.clock import BucketGrid, epoch_ms, timestamp_from_epoch_ms
from ticklab.functions.columns import explode_literals
from ticklab.jobs.result import JobResult
from ticklab.operators import correlation, tiles
from ticklab.operators.candles import (
    roll_up_or_reuse,
    candle_states,
    validate_widths,
    closes_from_states,
    flatten_states,
)
from ticklab.operators.pairs import PAIR_KEY, align, pairs_from_symbols
from ticklab.operators.selection import OPENING_PAIR, WHOLE_MARKET, Selection
from ticklab.operators.trades import filter_usable
from ticklab.session import with_shuffle_partitions
from ticklab.sinks.candle_text import read_candle_lines, write_candles
from ticklab.sinks.correlation import write_correlations
from ticklab.sinks.layout import write_quarantine, write_table
from ticklab.sinks.tape import is_writable, write_tape
from ticklab.sources import tape
from ticklab.sources.tables import read_table
from ticklab.storage.scratch import stage

DEFAULT_WIDTHS = (5, 10)

# Up to this many symbols, replicating each close to all its pairs is cheaper than packing tiles.
_SMALL_SYMBOL_COUNT = 8


def parse_to_candles(
    splits: DataFrame,
    root: str,
    selection: Selection,
    widths_ms: Sequence[int],
    grid: BucketGrid,
) -> tuple[DataFrame, DataFrame]:
    """Parse tape files and return the selected trades' candle states and the malformed lines.

    Trades are aggregated in the tasks that parse them, so individual trades are never materialized.
    """
    widths = validate_widths(widths_ms)
    base_width = math.gcd(*widths)
    pre_aggregate = partial(
        candle_states, widths_ms=[base_width], grid=grid, by=["reject"]
    )
    parsed = tape.parse_files(splits, root, selection.predicate(), pre_aggregate)
    return roll_up_or_reuse(parsed.trades, base_width, widths, grid), parsed.rejects


def build_session_candles(
    spark: SparkSession,
    source: str,
    output: str,
    width_ms: int,
    selection: Selection = WHOLE_MARKET,
    partitions: int | None = None,
) -> JobResult:
    """Write candles aligned to each day's session open as text to ``<output>/candles``.

    The result contains the lines read back from the output.
    """
    splits = tape.scan_tape_files(spark, source)
    grid = selection.grid("session")
    with with_shuffle_partitions(spark, partitions):
        states, rejects = parse_to_candles(splits, source, selection, [width_ms], grid)
    rejected_count = write_quarantine(rejects, f"{output}/rejects")
    write_candles(flatten_states(states, grid), f"{output}/candles", partitions)
    return JobResult(read_candle_lines(spark, f"{output}/candles"), rejected_count)


def build_multi_width_candles(
    spark: SparkSession,
    source: str,
    output: str,
    widths_ms: Sequence[int] = DEFAULT_WIDTHS,
    selection: Selection = OPENING_PAIR,
    partitions: int | None = None,
) -> JobResult:
    """Write candles of several widths to ``<output>/candles``, using one grid across all days."""
    splits = tape.scan_tape_files(spark, source)
    grid = selection.grid("global")
    with with_shuffle_partitions(spark, partitions):
        states, rejects = parse_to_candles(splits, source, selection, widths_ms, grid)
        rejected_count = write_quarantine(rejects, f"{output}/rejects")
        candles = flatten_states(states, grid).drop("session_date")
        candles = candles.coalesce(partitions) if partitions else candles
        return JobResult(write_table(candles, f"{output}/candles"), rejected_count)


def _correlate_all(
    closes: DataFrame,
    symbols: Sequence[str],
    widths: Sequence[int],
    shifts: Sequence[int] | None,
) -> DataFrame:
    spark = closes.sparkSession
    if not shifts and len(symbols) <= _SMALL_SYMBOL_COUNT:
        pairs = pairs_from_symbols(spark, symbols)
        expected_pairs = pairs.frame.withColumn("width", explode_literals(widths))
        correlations = correlation.aligned_correlations(align(closes, pairs), ["width"])
        return expected_pairs.join(correlations, [*PAIR_KEY, "width"], "left").fillna(
            0, "n_returns"
        )
    members = tiles.members_from_symbols(spark, symbols)
    expected_series = members.select("symbol", explode_literals(widths).alias("width"))
    summaries = correlation.segment_summaries(
        closes, members, shifts or (0,), expected_series
    )
    return correlation.correlations(
        summaries, ["width", "shift"] if shifts else ["width"]
    )


def correlate_returns(
    spark: SparkSession,
    source: str,
    output: str,
    widths_ms: Sequence[int] = DEFAULT_WIDTHS,
    selection: Selection = OPENING_PAIR,
    partitions: int | None = None,
    shifts: Sequence[int] | None = None,
) -> JobResult:
    """Correlate the candle returns of every pair of ``selection.symbols`` at each width.

    Every pair gets a row, even if it has no trades. If ``shifts`` is set, there is one row per lag
    of the second symbol, measured in candles. See ``write_correlations`` for the output files.
    """
    if selection.symbols is None:
        raise ValueError("the correlation job needs a list of symbols")
    splits = tape.scan_tape_files(spark, source)
    grid = selection.grid("global")
    with with_shuffle_partitions(spark, partitions):
        states, rejects = parse_to_candles(splits, source, selection, widths_ms, grid)
        closes = closes_from_states(states, grid)
        widths = validate_widths(widths_ms)
        result = stage(_correlate_all(closes, selection.symbols, widths, shifts)).frame
    rejected_count = write_quarantine(rejects, f"{output}/rejects")
    write_correlations(result, output, partitions)
    return JobResult(result, rejected_count)


def extract(
    deals: DataFrame, output: str, selection: Selection, partitions: int | None = None
) -> JobResult:
    """Write the selected deals as tape files to ``<output>/tape`` and read them back."""
    selected = selection.apply(filter_usable(deals)).select(*tape.TRADE_COLUMNS)
    writable = is_writable()
    rejected_count = write_quarantine(selected.where(~writable), f"{output}/rejects")
    write_tape(selected.where(writable), f"{output}/tape", partitions)
    written = tape.read_tape(deals.sparkSession, f"{output}/tape").trades
    return JobResult(written.drop("file_name"), rejected_count)


def get_quarantined_deals(spark: SparkSession, output: str) -> DataFrame:
    """Read the deals quarantined by ``extract``, truncating timestamps to tape precision (ms)."""
    quarantined = read_table(spark, f"{output}/rejects", "deals").select(
        *tape.TRADE_COLUMNS
    )
    return quarantined.withColumn("moment", timestamp_from_epoch_ms(epoch_ms("moment")))
