"""Sink that writes trades in the file format that the tape reader expects."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.clock import within_dates
from ticklab.functions.text import format_timestamp
from ticklab.sinks.layout import repartition_by_keys

HEADER = ("#SYMBOL", "MOMENT", "ID_DEAL", "PRICE_DEAL")

# Writable trades never contain a carriage return, so this disables quoting, escaping and comments.
_VERBATIM_CSV_OPTIONS = {
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_DEAL_ID = 10**18 - 1


def is_writable() -> Column:
    """Check a trade against the tape format's limits: no quoting, 18-digit IDs, 4-digit years."""
    return (
        F.col("symbol").rlike(r"\A[^#,\r\n][^,\r\n]*\z")
        & F.col("deal_id").between(-_MAX_DEAL_ID, _MAX_DEAL_ID)
        & within_dates("moment", dt.date.min, dt.date.max)
    )


def write_tape(trades: DataFrame, path: str, partitions: int | None = None) -> None:
    """Overwrite ``path`` with tape files partitioned by ``trade_date``, each with a header.

    Each task writes one file per date, sorted by time. Trades are shuffled only if ``partitions``
    is given. All trades must satisfy ``is_writable``.
    """
    if partitions is not None:
        trades = repartition_by_keys(trades, partitions)
    records = (
        trades.withColumn("trade_date", F.to_date("moment"))
        .sortWithinPartitions("trade_date", "moment", "deal_id")
        .select("trade_date", "symbol", format_timestamp("moment"), "deal_id", "price")
        .toDF("trade_date", *HEADER)
    )
    writer = records.write.mode("overwrite").partitionBy("trade_date")
    writer.options(header=True, **_VERBATIM_CSV_OPTIONS).csv(path)
