"""Validation and deduplication of the raw trade feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import is_finite

VERSION_ORDER = ("received_at", "price", "moment", "symbol")
"""Sort key for records with the same trade id; the maximum is the latest version."""


def is_usable() -> Column:
    """Return a non-null predicate: the record has a symbol, a timestamp and a finite price."""
    has_required_fields = F.expr(
        "symbol IS NOT NULL AND moment IS NOT NULL AND price IS NOT NULL"
    )
    return has_required_fields & is_finite("price")


def filter_usable(trades: DataFrame) -> DataFrame:
    """Return the records that pass ``is_usable``."""
    return trades.where(is_usable())


def filter_unusable(trades: DataFrame) -> DataFrame:
    """Return the records that fail ``is_usable``, with a rejection ``reason`` column."""
    reason = (
        F.when(F.isnull("symbol"), "no_symbol")
        .when(F.isnull("moment"), "no_moment")
        .otherwise("bad_price")
    )
    return trades.where(~is_usable()).withColumn("reason", reason)


def latest_versions(
    trades: DataFrame,
    extra_columns: Sequence[str] = (),
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by ``deal_id``, keeping the latest version of repeated or amended trades.

    ``extra_columns`` are kept in the output and also break ties. ``aggregations`` are computed over
    all records with the same id. Map-side aggregation combines duplicates before the shuffle.
    """
    latest = F.max(F.struct(*VERSION_ORDER, *extra_columns)).alias("latest")
    return (
        trades.groupBy("deal_id")
        .agg(latest, *aggregations)
        .select("*", "latest.*")
        .drop("latest")
    )
