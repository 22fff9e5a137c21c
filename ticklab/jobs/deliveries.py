"""Incremental processing of daily feed deliveries, with progress tracked in table metadata."""

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticklab.functions.clock import epoch_day
from ticklab.functions.numeric import floor_div
from ticklab.operators.skew import broadcast_if_small
from ticklab.sources.tables import from_records
from ticklab.storage.scratch import stage
from ticklab.storage.table import StoredTable

_PROGRESS_SCHEMA = "delivery date, last_received string, n_applied bigint"

_NUM_ID_RANGES = 1024
_RANGE_LIMITS = (1 << 20, 1 << 62)


def is_on_dates(column: str, days: Iterable[dt.date | str]) -> Column:
    """Check whether a date or timestamp column falls on one of the given dates."""
    epoch_days = (epoch_day(dt.date.fromisoformat(str(day))) for day in days)
    return F.unix_date(F.to_date(column)).isin(*epoch_days)


def iter_date_batches(
    df: DataFrame, date_column: str, days_per_batch: int, partition_expr: Column
) -> Iterator[tuple[tuple[dt.date, ...], DataFrame, set[str]]]:
    """Yield ``(dates, rows, partitions)`` in date order, ``days_per_batch`` dates at a time.

    ``partitions`` contains the distinct non-null values of ``partition_expr`` in the batch.

    The input is materialised once and partitioned by date, so each batch reads only its own rows.
    A filter is not enough: Spark's Parquet reader does not skip row groups on ``timestamp_ntz``.
    """
    pairs = F.collect_set(F.struct(date_column, partition_expr)).cast(
        "array<struct<day: string, name: string>>"
    )
    staged = stage(df, date_column, pairs=pairs)
    try:
        partitions_by_date = defaultdict(set)
        for date, name in staged.facts["pairs"]:
            partitions_by_date[dt.date.fromisoformat(date)].add(name)
        for days in batched(sorted(partitions_by_date), days_per_batch):
            affected_partitions = {
                name
                for date in days
                for name in partitions_by_date[date]
                if name is not None
            }
            yield days, staged.frame.where(
                is_on_dates(date_column, days)
            ), affected_partitions
    finally:
        staged.discard()


class _Messages(NamedTuple):
    """Fingerprint of a set of messages from one delivery: high-water mark, count and checksum."""

    last_received: str = ""
    number: int = 0
    checksum: int = 0

    def and_also(self, other: "_Messages") -> "_Messages":
        last_received = max(self.last_received, other.last_received)
        return _Messages(
            last_received, self.number + other.number, self.checksum ^ other.checksum
        )


class FeedProgress:
    """Tracks which feed messages have been applied to a table, using per-delivery metadata.

    Numbered parts of a feed are disjoint, so each is applied once regardless of its contents.
    Without a ``part``, a message is new if it was received after its delivery's high-water mark.
    The remaining messages must exactly match those already applied. Otherwise the feed is rejected,
    unless the table is ``repeatable`` (idempotent) and can safely reprocess them.
    """

    def __init__(
        self, table: StoredTable, part: int | None = None, repeatable: bool = False
    ):
        self._table = table
        self._part = part
        self._repeatable = repeatable
        self._new: dict[str, _Messages] = {}

    def _applied(self) -> dict[str, _Messages]:
        fingerprints = self._table.notes.get("deliveries", {})
        return {
            day: _Messages(*fingerprint) for day, fingerprint in fingerprints.items()
        }

    def _done_in_part(self) -> list[str]:
        metadata = self._table.notes
        return (
            metadata["part_deliveries"]
            if metadata.get("part", -1) == self._part
            else []
        )

    def _is_new(self) -> Column:
        if self._part is None:
            return F.expr(
                "coalesce(received_at > CAST(last_received AS TIMESTAMP_NTZ), true)"
            )
        is_current_or_newer = self._part >= self._table.notes.get("part", -1)
        return F.lit(is_current_or_newer) & ~is_on_dates(
            "delivery", self._done_in_part()
        )

    def pending(self, feed: DataFrame) -> DataFrame:
        """Return pending messages with their ``delivery`` date and its ``n_applied`` count."""
        applied = self._applied()
        records = (
            (dt.date.fromisoformat(day), *fingerprint[:2])
            for day, fingerprint in applied.items()
        )
        progress = from_records(feed.sparkSession, records, _PROGRESS_SCHEMA)
        messages = feed.withColumn("delivery", F.to_date("received_at")).dropna(
            subset="delivery"
        )
        messages = messages.join(
            broadcast_if_small(progress), "delivery", "left"
        ).fillna(0, "n_applied")
        delivery_stats = messages.groupBy("delivery", self._is_new()).agg(
            F.max("received_at").cast("string"),
            F.count("*"),
            F.bit_xor(F.xxhash64(*feed.columns)),
        )
        delivery_stats = delivery_stats.withColumn(
            "delivery", F.col("delivery").cast("string")
        )
        mismatched_days = []
        for day, is_new, *stats in delivery_stats.collect():
            if is_new:
                self._new[day] = _Messages(*stats)
            elif self._part is None and _Messages(*stats) != applied[day]:
                mismatched_days.append(day)
        if mismatched_days and not self._repeatable:
            raise ValueError(
                f"other messages of {mismatched_days} were applied; pass new ones as a part"
            )
        return messages.where(
            self._is_new() | is_on_dates("delivery", mismatched_days)
        ).drop("last_received")

    def new_days(self) -> list[str]:
        """Return the sorted delivery dates for which ``pending`` found new messages."""
        return sorted(self._new)

    def notes_after(self, days: Iterable[dt.date]) -> dict[str, Any]:
        """Build the progress metadata to commit with the pending messages for ``days``."""
        day_keys = list(map(str, days))
        applied = self._applied()
        for day in filter(self._new.get, day_keys):
            applied[day] = applied.get(day, _Messages()).and_also(self._new[day])
        metadata: dict[str, Any] = {"deliveries": applied}
        if self._part is not None:
            metadata |= {
                "part": self._part,
                "part_deliveries": [*self._done_in_part(), *day_keys],
            }
        return metadata


def id_distribution_stats(condition: Column | bool = True) -> Column:
    """Aggregate the approximate 2nd and 98th ID percentiles and the number of delivery dates.

    Only messages matching ``condition`` are included. Use it as an observed metric on an existing
    scan to avoid an extra pass.
    """
    ids = F.when(F.lit(condition), F.col("deal_id"))
    days = F.when(F.lit(condition), F.to_date("received_at"))
    return F.struct(
        F.percentile_approx(ids, [0.02, 0.98], 100), F.size(F.collect_set(days))
    )


def estimate_ids_per_day(id_stats: Row) -> int:
    """Estimate the daily increase in IDs from the result of ``id_distribution_stats``."""
    (bounds, n_days), (min_size, max_size) = id_stats, _RANGE_LIMITS
    return (
        min(max((bounds[1] - bounds[0]) // n_days, min_size), max_size)
        if bounds and n_days
        else min_size
    )


def id_range(range_size: int) -> Column:
    """Return the index of the ID range containing ``deal_id``, wrapped to cap the range count."""
    return F.pmod(floor_div("deal_id", range_size), _NUM_ID_RANGES).cast("int")
