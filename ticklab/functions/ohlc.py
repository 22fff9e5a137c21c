"""Open, high, low and close (OHLC) aggregates.

A candle's *state* consists of ``opening`` and ``closing`` (the first and last trade as a struct of
timestamp, ID and price), ``high`` and ``low``. Merging states is order-independent and idempotent,
so the same aggregates work for map-side combines, roll-ups, upserts and stream replays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close")

STATE_SCHEMA = """
    opening struct<moment: timestamp_ntz, deal_id: bigint, price: double>,
    high double,
    low double,
    closing struct<moment: timestamp_ntz, deal_id: bigint, price: double>"""


def trade_struct() -> Column:
    """Build a trade struct that sorts by timestamp, then ID, then price."""
    return F.struct("moment", "deal_id", "price")


def trade_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce trades to a candle state."""
    trade = trade_struct()
    return [
        F.min(trade).alias("opening"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade).alias("closing"),
    ]


def state_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge candle states."""
    return [
        F.min("opening").alias("opening"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("closing").alias("closing"),
    ]


def price_columns() -> list[Column | str]:
    """Return the open, high, low and close price columns of a candle state."""
    return [
        F.expr("opening.price AS open"),
        "high",
        "low",
        F.expr("closing.price AS close"),
    ]
