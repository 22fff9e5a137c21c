"""Parse trade tapes: comma-separated text files whose headers may reorder the columns.

A line that starts with ``#`` is a header. For the rest of the file, it maps each column to the last
field that contains the column's name; columns it does not name keep their previous positions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklab.functions import text
from ticklab.functions.columns import with_pushdown_barrier
from ticklab.functions.numeric import is_finite
from ticklab.operators.series import forward_fill
from ticklab.operators.skew import fits_broadcast, coalesce_if_tiny
from ticklab.sources.lines import (
    group_splits_by_file,
    numbered_lines,
    with_split_metadata,
)
from ticklab.storage.scratch import Sized, stage

# Header names of the trade columns, and their default positions before the first header.
HEADER_NAMES = {
    "symbol_pos": "SYMBOL",
    "moment_pos": "MOMENT",
    "id_pos": "ID_DEAL",
    "price_pos": "PRICE_DEAL",
}
DEFAULT_POSITIONS = {"symbol_pos": 0, "moment_pos": 2, "id_pos": 3, "price_pos": 4}

POSITIONS = tuple(HEADER_NAMES)
TRADE_COLUMNS = ("symbol", "moment", "deal_id", "price")

# Up to this many layout ranges, skip binning and compare each line with every range in its file.
_MAX_UNBINNED_RANGES = 128


@dataclass(frozen=True)
class ParsedTape:
    """Parsed tape files: their valid ``trades``, and their malformed lines as ``rejects``."""

    trades: DataFrame
    rejects: DataFrame


def _is_column_header() -> Column:
    line = F.col("line_text")
    return line.startswith("#") & line.rlike("|".join(HEADER_NAMES.values()))


def _parse_header_positions() -> dict[str, Column]:
    """Return each column's position, or null unless the line is a header that names it."""
    line = F.col("line_text")
    fields = F.when(line.startswith("#"), F.split(line, ","))

    def find_last_index(name: str) -> Column:
        return F.array_max(
            F.transform(fields, lambda field, i: F.when(field.contains(name), i))
        )

    return {column: find_last_index(name) for column, name in HEADER_NAMES.items()}


def _build_layout_ranges(headers: DataFrame) -> DataFrame:
    """Return the line ranges between layout-changing headers, each with its ``POSITIONS``."""
    window = Window.partitionBy("file_name").orderBy("line_no")
    layout = F.array(*POSITIONS)
    default = F.lit(list(DEFAULT_POSITIONS.values()))
    return (
        headers.withColumns(_parse_header_positions())
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in POSITIONS}
        )
        .fillna(DEFAULT_POSITIONS)
        .withColumn(
            "changes", layout != F.coalesce(F.lag(layout).over(window), default)
        )
        .where("changes")
        .withColumn("next_no", F.lead("line_no").over(window))
        .selectExpr(
            "file_name AS header_file", "line_no AS header_no", "next_no", *POSITIONS
        )
    )


def _join_layout_ranges(lines: DataFrame, ranges: Sized) -> DataFrame:
    """Match each line to its layout range with a broadcast range join.

    With many ranges, each file is divided into as many bins as it has ranges, and a line is only
    compared with the ranges that overlap its bin: two on average, even if headers are clustered.
    """
    in_range = F.expr(
        "file_name = header_file AND line_no >= header_no"
        " AND (next_no IS NULL OR line_no < next_no)"
    )
    if ranges.rows <= _MAX_UNBINNED_RANGES:
        return lines.join(F.broadcast(ranges.frame), in_range, "left")

    def get_bin(line_no: str) -> Column:
        return F.expr(f"least({line_no} div span, last_block)")

    bin_specs = ranges.frame.groupBy("header_file").agg(
        F.expr("max(abs(header_no)) div count(1) + 1 AS span"),
        F.count("*").alias("last_block"),
    )
    bin_ids = F.explode(F.sequence(get_bin("header_no"), get_bin("next_no")))
    range_bins = ranges.frame.join(bin_specs, "header_file").select(
        *ranges.frame.columns, bin_ids
    )
    specs_by_file = bin_specs.withColumnRenamed("header_file", "file_name")
    joined = lines.join(F.broadcast(specs_by_file), "file_name", "left")
    return joined.join(
        F.broadcast(range_bins), in_range & (get_bin("line_no") == F.col("col")), "left"
    )


def with_column_positions(lines: DataFrame, headers: Sized | None = None) -> DataFrame:
    """Add the column ``POSITIONS`` that apply to each line.

    Pass ``headers`` if the column header lines have already been extracted. They are broadcast to
    avoid shuffling the lines, unless the headers alone exceed the broadcast threshold.
    """
    headers = headers or stage(lines.where(_is_column_header()))
    ranges = headers.narrowed(_build_layout_ranges(coalesce_if_tiny(headers)))
    if fits_broadcast(ranges):
        with_positions = _join_layout_ranges(lines, ranges)
    else:
        with_header_positions = lines.withColumns(_parse_header_positions())
        with_positions = forward_fill(
            with_header_positions, ["file_name"], "line_no", POSITIONS
        )
    return with_positions.select(*lines.columns, *POSITIONS).fillna(DEFAULT_POSITIONS)


def parse_lines(lines: DataFrame, headers: Sized | None = None) -> DataFrame:
    """Parse and classify lines given as ``file_name``, ``line_no`` and ``line_text``.

    Adds the ``POSITIONS``, the ``TRADE_COLUMNS`` and ``kind``, which is ``header``, ``trade``,
    ``blank`` or, for a malformed line, its first validation error.
    """
    line = F.col("line_text")
    symbol, moment, deal_id, price = (
        F.get("fields", position) for position in POSITIONS
    )
    typed = (
        with_column_positions(lines, headers)
        .withColumn("fields", F.split(line, ","))
        .withColumns(
            {
                "is_short": F.size("fields") <= F.greatest(*POSITIONS),
                "symbol": symbol,
                "digits": text.parse_timestamp_digits(moment),
                "deal_id": text.parse_integer(deal_id),
                "price": text.parse_number(price),
            }
        )
        .withColumn("moment", text.timestamp_from_digits(F.col("digits")))
    )
    kind = (
        F.when(line.startswith("#"), "header")
        .when(F.isnull("digits") & text.is_blank(line), "blank")
        .when(F.col("is_short"), "short_line")
        .when(F.col("symbol") == "", "empty_symbol")
        .when(F.isnull("moment"), "bad_moment")
        .when(F.isnull("deal_id"), "bad_id")
        .when(is_finite("price"), "trade")
        .otherwise("bad_price")
    )
    parsed = with_pushdown_barrier(kind.alias("kind"), *TRADE_COLUMNS)
    return typed.select(*lines.columns, *POSITIONS, parsed)


def is_trade() -> Column:
    """Return whether a parsed line is a valid trade."""
    return F.col("kind") == "trade"


def is_malformed() -> Column:
    """Return whether a parsed line is anything other than a valid trade, a header or blank."""
    return ~F.col("kind").isin("trade", "header", "blank")


def _reject_struct() -> Column:
    return F.expr("struct(file_name, line_no, line_text, kind AS reason)")


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Select the malformed lines with their file name, line number and reject ``reason``."""
    return (
        parsed.where(is_malformed())
        .select(_reject_struct().alias("reject"))
        .select("reject.*")
    )


def parse_files(
    splits: DataFrame,
    root: str,
    trade_filter: Column | None = None,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> ParsedTape:
    """Parse whole files under ``root``, keeping the trades that match ``trade_filter``.

    ``splits`` is the output of ``with_split_metadata``. The text is parsed once, eagerly; trades
    and rejects are then read from a typed scratch table. ``aggregate`` may pre-aggregate the trades
    before staging. It must group by the ``reject`` column, which is null for trades and preserves
    the malformed lines through the aggregation.

    Files are processed in groups whose index of splits and headers can be broadcast, so the text
    is not shuffled regardless of the number of files.
    """
    is_valid = is_trade()
    row_filter = is_malformed() | (
        is_valid if trade_filter is None else is_valid & trade_filter
    )
    reject = F.when(~is_valid, _reject_struct()).alias("reject")

    def parse(group: DataFrame, depth: int = 0) -> DataFrame:
        with numbered_lines(group, root, _is_column_header()) as numbered:
            if numbered.groups == 1:
                parsed = parse_lines(numbered.lines, numbered.marked)
                df = parsed.where(row_filter).select(
                    "file_name", *TRADE_COLUMNS, reject
                )
                return stage(aggregate(df) if aggregate else df).frame
        subgroups = group_splits_by_file(group, numbered.groups + 1, depth)
        return reduce(
            DataFrame.unionByName,
            (parse(subgroup, depth + 1) for subgroup in subgroups),
        )

    staged_df = parse(splits)
    rejects = staged_df.where("reject.reason IS NOT NULL").select("reject.*")
    return ParsedTape(staged_df.where("reject.reason IS NULL").drop("reject"), rejects)


def scan_tape_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a file, folder or glob as text lines with split metadata."""
    return with_split_metadata(spark.read.text(path, recursiveFileLookup=True))


def read_tape(
    spark: SparkSession, path: str, trade_filter: Column | None = None
) -> ParsedTape:
    """Read the tape files at ``path`` and parse them with ``parse_files``."""
    return parse_files(scan_tape_files(spark, path), path, trade_filter)
