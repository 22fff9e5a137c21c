"""Candle tables with incremental upserts, restatement after trade amendments, and roll-ups."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ticklab.functions import ohlc
from ticklab.functions.clock import timestamp_from_epoch_ms, timestamp_ntz_literal
from ticklab.jobs.deliveries import (
    FeedProgress,
    iter_date_batches,
    id_range,
    id_distribution_stats,
    estimate_ids_per_day,
)
from ticklab.operators.candles import (
    STATE_KEY,
    candle_states,
    candles,
    flatten_states,
    roll_up,
)
from ticklab.operators.selection import MAIN_SESSION, Selection
from ticklab.operators.skew import broadcast_if_small, fits_broadcast
from ticklab.operators.trades import VERSION_ORDER, latest_versions, filter_usable
from ticklab.sinks.layout import write_table
from ticklab.storage.scratch import Sized, scratch_scope, stage
from ticklab.storage.table import StoredTable

STATE_SCHEMA = f"symbol string, width_ms bigint, start_ms bigint, {ohlc.STATE_SCHEMA}, session_date date"


def with_session_date(states: DataFrame) -> DataFrame:
    """Add the ``session_date`` partition column to candle states."""
    return states.withColumn(
        "session_date", F.to_date(timestamp_from_epoch_ms("start_ms"))
    )


def merged(states: DataFrame, *extra: Column) -> DataFrame:
    """Merge states by candle key and session date, also computing any ``extra`` aggregates."""
    return states.groupBy(*STATE_KEY, "session_date").agg(
        *ohlc.state_merge_aggregates(), *extra
    )


def _merge_delivery_states(states: DataFrame) -> DataFrame:
    return merged(
        states,
        F.expr("array_distinct(flatten(collect_list(deliveries))) AS deliveries"),
    )


class CandleStore:
    """Date-partitioned table of epoch-aligned candles, upserted from daily trade deliveries.

    Each candle stores its opening and closing trade, so a late-arriving trade can update it without
    rereading earlier trades. Messages are not deduplicated by ID: one that repeats an ID at a
    different price also contributes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_ms: int,
        selection: Selection = MAIN_SESSION,
    ):
        self.width_ms = width_ms
        self.selection = selection
        schema = f"{STATE_SCHEMA}, deliveries array<date>"
        self.table = StoredTable(
            spark, path, schema, "session_date", width_ms=width_ms, selection=selection
        )

    def merge(
        self, feed: DataFrame, per_commit: int = 1, part: int | None = None
    ) -> None:
        """Merge unprocessed messages from the feed or one ``part`` of it. See ``FeedProgress``.

        Batching several days ``per_commit`` makes backfills cheaper without changing the result.
        """
        progress = FeedProgress(self.table, part, repeatable=True)
        trades = self.selection.apply(filter_usable(progress.pending(feed)))
        states = with_session_date(
            candle_states(trades, [self.width_ms], by=["delivery"])
        )
        batches = iter_date_batches(
            states, "delivery", per_commit, F.col("session_date")
        )
        for days, batch_states, affected_partitions in batches:
            updates = batch_states.withColumn("deliveries", F.array("delivery"))
            self.table.upsert(
                updates,
                _merge_delivery_states,
                affected_partitions,
                **progress.notes_after(days),
            )

    def read(self) -> DataFrame:
        """Return each candle with its contributing delivery count and latest delivery date."""
        count_expr = "bigint(size(deliveries)) AS n_deliveries"
        delivery_exprs = count_expr, "array_max(deliveries) AS last_delivery"
        return flatten_states(
            self.table.read().selectExpr("*", *delivery_exprs).drop("deliveries")
        )


def _collect_date_id_ranges(range_size: int) -> Column:
    """Build an aggregate that collects the distinct (session date, ID range) pairs."""
    pairs = F.collect_set(F.struct("session_date", id_range(range_size)))
    return pairs.cast("array<struct<day: string, id_range: int>>")


def _group_ranges_by_date(date_range_pairs: Iterable[Row]) -> dict[str, list[int]]:
    ranges_by_date: dict[str, list[int]] = {}
    for day, range_index in sorted(
        pair for pair in date_range_pairs if None not in pair
    ):
        ranges_by_date.setdefault(day, []).append(range_index)
    return ranges_by_date


class RestatedCandleStore:
    """Date-partitioned table of epoch-aligned candles built from each trade's latest version.

    Merging cannot retract a high or low, so all partitions affected by an amendment (the trade's
    old and new dates) are recomputed and overwritten in one commit. To support this,
    ``<path>/trades`` stores the latest versions by date, with each date's ID ranges as metadata.
    """

    _SCHEMA = (
        "symbol string, start timestamp_ntz, open double, high double, low double, close double,"
        " session_date date"
    )
    _TRADE_SCHEMA = (
        "deal_id bigint, received_at timestamp_ntz, price double, moment timestamp_ntz,"
        " symbol string, session_date date"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_ms: int,
        selection: Selection = MAIN_SESSION,
    ):
        self.width_ms = width_ms
        self.selection = selection
        self.table = StoredTable(
            spark,
            path,
            self._SCHEMA,
            "session_date",
            width_ms=width_ms,
            selection=selection,
        )
        self.trades = StoredTable(
            spark, f"{path}/trades", self._TRADE_SCHEMA, "session_date"
        )

    def restate(
        self, feed: DataFrame, received_before: dt.datetime | None = None
    ) -> None:
        """Apply feed messages, optionally only those received before a cutoff, and restate candles.

        Messages may arrive in any order, and earlier ones do not need to be resent. Nothing is
        written if no trade changes.
        """
        messages = filter_usable(feed)
        if received_before is not None:
            messages = messages.where(
                F.col("received_at") < timestamp_ntz_literal(received_before)
            )
        with scratch_scope():
            self._keep_latest(messages)
        source_version = self.table.notes.get("trades_version", 0)
        if stale_days := [
            day
            for day, version in self.trades.changed_in.items()
            if version > source_version
        ]:
            restated = candles(
                self.selection.apply(self.trades.read(stale_days)), [self.width_ms]
            )
            self.table.commit(restated, stale_days, trades_version=self.trades.version)

    def _keep_latest(self, messages: DataFrame) -> None:
        latest_trades = latest_versions(messages).withColumn(
            "session_date", F.to_date("moment")
        )
        if self.trades.version:
            self._amend_trades(latest_trades)
        else:
            self._store_first_trades(latest_trades)

    def _store_first_trades(self, latest_trades: DataFrame) -> None:
        staged = stage(
            latest_trades,
            days=self.trades.partition_names(),
            spread=id_distribution_stats(),
        )
        if staged.rows:
            range_size = estimate_ids_per_day(staged.facts["spread"])
            observation = Observation()
            observed_trades = staged.frame.observe(
                observation, _collect_date_id_ranges(range_size).alias("ranges")
            )
            metadata = {
                "range_size": range_size,
                "id_ranges": lambda: _group_ranges_by_date(observation.get["ranges"]),
            }
            self.trades.commit(observed_trades, staged.facts["days"], **metadata)

    def _amend_trades(self, latest_trades: DataFrame) -> None:
        range_size = self.trades.notes["range_size"]
        stored_ranges = self.trades.notes["id_ranges"]
        staged = stage(latest_trades, ranges=_collect_date_id_ranges(range_size))
        new_ranges = _group_ranges_by_date(staged.facts["ranges"])
        affected_ranges = set().union(*new_ranges.values())
        stored_trades = self.trades.read(
            day
            for day, ranges in stored_ranges.items()
            if affected_ranges & set(ranges)
        )

        version = F.struct(*VERSION_ORDER)
        if fits_broadcast(ids := staged.select("deal_id")):
            # Broadcast a small delivery's IDs to avoid shuffling the stored partitions.
            stored_trades = stored_trades.join(
                F.broadcast(ids.frame), "deal_id", "semi"
            )
        old_versions = stored_trades.select("deal_id", version.alias("old"))
        joined = staged.frame.join(old_versions, "deal_id", "left")
        affected_days = F.array_union(
            F.collect_set("session_date"), F.collect_set(F.to_date("old.moment"))
        )
        upserts = stage(
            joined.where(F.isnull("old") | (version > F.col("old"))),
            days=affected_days.cast("array<string>"),
            n_amended=F.count("old"),
        )
        if upserts.rows:
            target_trades = self.trades.read(upserts.facts["days"])
            amendments = Sized(
                upserts.frame.where(F.isnotnull("old")), upserts.facts["n_amended"]
            )
            unchanged_trades = target_trades.join(
                broadcast_if_small(amendments.select("deal_id")), "deal_id", "anti"
            )
            merged_ranges = {
                day: sorted({*stored_ranges.get(day, []), *ranges})
                for day, ranges in new_ranges.items()
            }
            merged_trades = unchanged_trades.unionByName(upserts.frame.drop("old"))
            metadata = {
                "range_size": range_size,
                "id_ranges": stored_ranges | merged_ranges,
            }
            self.trades.commit(merged_trades, upserts.facts["days"], **metadata)

    def read(self, days: Iterable[dt.date | str] | None = None) -> DataFrame:
        """Return the current candles for ``days`` (all dates by default)."""
        return self.table.read(days)

    def changes_since(self, version: int) -> DataFrame:
        """Return current prices with a status: ``added``, ``removed``, ``changed`` or ``kept``."""
        prices = F.struct(*ohlc.PRICE_COLUMNS)
        changed_days = {
            day
            for day, last_version in self.table.changed_in.items()
            if last_version > version
        }
        old_prices = (
            self.table.as_of(version)
            .read(changed_days)
            .select("start", "symbol", prices.alias("old"))
        )
        new_prices = self.read(changed_days).select(
            "start", "symbol", prices.alias("new")
        )
        status = (
            F.when(F.isnull("old"), "added")
            .when(F.isnull("new"), "removed")
            .when(F.col("old") == F.col("new"), "kept")
            .otherwise("changed")
        )
        joined = old_prices.join(new_prices, ["start", "symbol"], "full")
        restated = joined.select("symbol", "start", status.alias("status"), "new.*")
        unchanged = self.read(self.table.changed_in.keys() - changed_days).withColumn(
            "status", F.lit("kept")
        )
        return restated.unionByName(unchanged.drop("session_date"))


def store_base_candles(trades: DataFrame, width_ms: int, path: str) -> None:
    """Create or overwrite ``<path>/base_candles``, the source for roll-ups to wider candles."""
    write_table(
        with_session_date(candle_states(trades, [width_ms])),
        f"{path}/base_candles",
        "session_date",
    )


def roll_up_stored(
    spark: SparkSession,
    base: str,
    base_width_ms: int,
    widths_ms: Sequence[int],
    output: str,
) -> DataFrame:
    """Roll up the candles in ``base`` into ``<output>/wider_candles`` without reading trades.

    The table is partitioned by width, and ``n_base`` counts the base candles in each row.
    """
    states = spark.read.schema(STATE_SCHEMA).parquet(f"{base}/base_candles")
    rolled_up = roll_up(
        states, base_width_ms, widths_ms, extra=[F.count("*").alias("n_base")]
    )
    return write_table(flatten_states(rolled_up), f"{output}/wider_candles", "width_ms")
