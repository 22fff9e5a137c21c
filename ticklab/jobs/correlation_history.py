"""Cumulative pairwise correlations, updated incrementally by trading day."""

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate, batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import buckets_per_day, epoch_day
from ticklab.functions.columns import explode_literals
from ticklab.jobs.candle_store import STATE_SCHEMA, with_session_date, merged
from ticklab.operators import moments
from ticklab.operators.candles import STATE_KEY, candle_states, closes_from_states
from ticklab.operators.correlation import segment_summaries
from ticklab.operators.pairs import PAIR_KEY
from ticklab.operators.selection import MAIN_SESSION, Selection
from ticklab.operators.trades import filter_usable
from ticklab.storage.scratch import scratch_scope, stage
from ticklab.storage.table import StoredTable

SCHEMA = f"sec1 string, sec2 string, {moments.SUMMARY_SCHEMA}, segment bigint, session_date date"


class CorrelationHistory:
    """End-of-day snapshots of each pair's cumulative return statistics.

    Each date partition contains every pair seen so far, so a new day needs only its own trades and
    the previous partition. ``segment`` is the last epoch day on which the pair traded. Member
    candles are stored in ``<path>/candles``. When a late-arriving trade changes a close, the
    snapshots from that date onwards are recomputed from those candles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        members: DataFrame,
        width_ms: int,
        selection: Selection = MAIN_SESSION,
    ):
        self.members, self.selection = members, selection
        self.width_ms = width_ms
        self.day_span = buckets_per_day(width_ms)
        self.table, self.candles = (
            StoredTable(
                spark,
                table_path,
                schema,
                "session_date",
                width_ms=width_ms,
                selection=selection,
            )
            for table_path, schema in (
                (path, SCHEMA),
                (f"{path}/candles", STATE_SCHEMA),
            )
        )

    def extend(self, feed: DataFrame, per_commit: int = 1) -> None:
        """Apply the feed's trades idempotently. They may span any dates and arrive in any order.

        Batching several days ``per_commit`` makes backfills cheaper.
        """
        with scratch_scope():
            self._keep_closes(feed)
        days = sorted(self.candles.changed_in)
        # Each snapshot depends on the latest candle version across its own and all earlier dates.
        required_versions = dict(
            zip(days, accumulate(map(self.candles.changed_in.get, days), max))
        )
        stale_days = [
            day for day in days if self._built_from().get(day) != required_versions[day]
        ]
        previous_days = dict(zip(days[1:], days))
        for batch_days in batched(stale_days, per_commit):
            source_versions = self._built_from() | {
                day: required_versions[day] for day in batch_days
            }
            snapshots = self._chained(previous_days.get(batch_days[0]), batch_days)
            self.table.commit(snapshots, batch_days, built_from=source_versions)

    def _built_from(self) -> dict[str, int]:
        return self.table.notes.get("built_from", {})

    def _keep_closes(self, feed: DataFrame) -> None:
        states = with_session_date(
            candle_states(self.selection.apply(filter_usable(feed)), [self.width_ms])
        )
        member_states = states.join(self.members, "symbol", "semi")
        staged = stage(member_states, days=self.candles.partition_names())
        stored_closes = self.candles.read(staged.facts["days"]).selectExpr(
            *STATE_KEY, "closing AS known"
        )
        joined = staged.frame.join(stored_closes, list(STATE_KEY), "left")
        updates = joined.where("known IS NULL OR closing > known")
        if not updates.isEmpty():
            self.candles.upsert(updates, merged)

    def _chained(self, previous_day: str | None, days: Sequence[str]) -> DataFrame:
        closes = closes_from_states(self.candles.read(days)).drop("width")
        summaries = segment_summaries(closes, self.members, span=self.day_span).drop(
            "shift"
        )
        epoch_days = (epoch_day(dt.date.fromisoformat(day)) for day in days)
        summaries_to_date = (
            self.table.read([previous_day])
            .drop("session_date")
            .unionByName(summaries)
            .withColumn("day", explode_literals(epoch_days, "int"))
            .where("segment <= day")
        )
        snapshots = moments.merge_summaries(summaries_to_date, [*PAIR_KEY, "day"])
        return snapshots.withColumn("session_date", F.date_from_unix_date("day"))

    def read(self) -> DataFrame:
        """Return ``n_returns`` and ``correlation`` per pair and date with a shared time bucket."""
        active_pairs = self.table.read().where("segment = unix_date(session_date)")
        return active_pairs.select(
            *PAIR_KEY, "session_date", "n_returns", moments.correlation()
        )
