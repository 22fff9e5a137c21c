"""Text sink for ``symbol,start,open,high,low,close`` candle lines, partitioned by symbol."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions import text
from ticklab.functions.clock import epoch_ms
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.sinks.layout import repartition_by_keys

# Prices have one decimal place; Java's formatter rounds half away from zero.
LINE_FORMAT = "%s,%s,%.1f,%.1f,%.1f,%.1f"

_CANDLES_PER_FILE = 1 << 22
_MAX_FOLDER_NAME_LENGTH = 64


def _safe_folder_name(symbol: Column) -> Column:
    """Return the symbol if it is a safe folder name; otherwise sanitise it and append its hash."""
    sanitised = F.substring(
        F.regexp_replace(symbol, r"[^\w.-]", "_"), 1, _MAX_FOLDER_NAME_LENGTH
    )
    return F.when(sanitised == symbol, symbol).otherwise(
        F.concat_ws("~", sanitised, F.md5(symbol))
    )


def write_candles(candles: DataFrame, path: str, partitions: int | None = None) -> None:
    """Overwrite ``path`` with ``symbol=<symbol>`` partitions, sorting each file by time.

    Long symbol histories are split into periods so that they can be written in parallel.
    """
    line = F.format_string(
        LINE_FORMAT, "symbol", text.format_timestamp("start"), *PRICE_COLUMNS
    )
    lines = candles.select(
        _safe_folder_name(F.col("symbol")).alias("symbol"),
        F.floor(epoch_ms("start") / F.col("width_ms") / _CANDLES_PER_FILE).alias(
            "period"
        ),
        "start",
        line.alias("line"),
    )
    repartitioned = repartition_by_keys(lines, partitions, "symbol", "period")
    sorted_lines = repartitioned.sortWithinPartitions("symbol", "start").select(
        "symbol", "line"
    )
    sorted_lines.write.mode("overwrite").partitionBy("symbol").text(path)


def read_candle_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read candle text files into ``symbol``, ``start`` and ``candle_line`` columns."""
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "split_part(value, ',', 1) AS symbol",
        "bigint(split_part(value, ',', 2)) AS digits",
        "value AS candle_line",
    )
    start = text.timestamp_from_digits(F.col("digits")).alias("start")
    return lines.select("symbol", start, "candle_line")
