"""Streaming trade deduplication and latest prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions import ohlc
from ticklab.functions.clock import epoch_seconds
from ticklab.functions.hashing import hash_bucket
from ticklab.functions.numeric import floor_div
from ticklab.operators.skew import fits_broadcast
from ticklab.operators.trades import filter_unusable, filter_usable
from ticklab.storage.lookup import build_pushdown_filter
from ticklab.storage.scratch import Sized, observe_metrics, stage
from ticklab.streaming.base import StreamJob, get_latest_records


def _with_time_columns(trades: DataFrame) -> DataFrame:
    minute = floor_div(epoch_seconds("moment"), 60)
    return trades.withColumns({"minute": minute, "trade_date": F.to_date("moment")})


class DistinctTrades(StreamJob):
    """Append deduplicated trades to ``<root>/trades`` and write unusable rows to ``rejects``.

    Duplicates can arrive arbitrarily late, so the table itself is the deduplication state. They
    share an event time, so a batch is compared only with stored trades from the same minutes.
    """

    _KEY = ("deal_id", "symbol", "moment", "price")
    _SCHEMA = (
        "deal_id bigint, symbol string, moment timestamp_ntz, price double,"
        " first_received_at timestamp_ntz, minute bigint, trade_date date"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = self.open_table(
            "trades", self._SCHEMA, "trade_date", sort_by="minute"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dated_df = _with_time_columns(batch)
        # A message can only duplicate a stored trade if its date partition already exists.
        maybe_duplicate = F.col("trade_date").isin(*self.table.changed_in)
        observed_df, observation = observe_metrics(
            dated_df,
            dates=self.table.partition_names(),
            n_minutes=F.approx_count_distinct("minute"),
            n_may_repeat=F.count_if(maybe_duplicate),
        )
        self.set_aside(filter_unusable(observed_df), "rejects", batch_id)

        messages = filter_usable(dated_df)
        metrics = observation.get
        minute_filter = build_pushdown_filter(
            "minute", messages.select("minute"), about=metrics["n_minutes"]
        )
        existing_df = (
            self.table.read(metrics["dates"]).where(minute_filter).select(*self._KEY)
        )
        candidate_ids = Sized(
            messages.where(maybe_duplicate).select("deal_id"), metrics["n_may_repeat"]
        )
        new_trades = self._unseen(messages, existing_df, candidate_ids)
        self.table.commit(
            _with_time_columns(new_trades), n_appended=len(metrics["dates"])
        )
        self.table.compact()

    def _unseen(
        self, messages: DataFrame, existing_df: DataFrame, candidate_ids: Sized
    ) -> DataFrame:
        """Return distinct trades not in ``existing_df``; only ``candidate_ids`` can match it."""
        first_received_at = F.min("received_at").alias("first_received_at")
        if not fits_broadcast(candidate_ids):
            deduplicated_df = messages.groupBy(*self._KEY).agg(first_received_at)
            return deduplicated_df.join(
                existing_df.hint("merge"), list(self._KEY), "anti"
            )
        # Shuffle only the stored trades with candidate IDs, together with the batch. An anti join
        # would reshuffle the batch, as Spark does not reuse partitioning on a floating-point key.
        matched_df = existing_df.join(
            F.broadcast(candidate_ids.frame), "deal_id", "semi"
        )
        combined_df = messages.selectExpr(
            *self._KEY, "received_at", "false AS stored"
        ).unionByName(
            matched_df.selectExpr(*self._KEY, "NULL AS received_at", "true AS stored")
        )
        trades = combined_df.groupBy(*self._KEY).agg(
            first_received_at, F.bool_or("stored").alias("stored")
        )
        return trades.where("NOT stored").drop("stored")

    def read(self) -> DataFrame:
        return self.table.read().drop("minute", "trade_date")


class PriceBoard(StreamJob):
    """Upsert each symbol's latest trade and that day's open, high and low into ``<root>/board``.

    Each aggregate orders by date first, so one row of Spark state per symbol is enough: trades from
    a later date replace the current values, and trades from an earlier date have no effect.
    """

    output_mode = "update"

    _SCHEMA = (
        "symbol string, moment timestamp_ntz, deal_id bigint, price double, day_open double,"
        " day_high double, day_low double, batch_id bigint, shard int"
    )

    def __init__(self, spark: SparkSession, root: str, shards: int = 1):
        super().__init__(spark, root)
        self.table = self.open_table("board", self._SCHEMA, "shard")
        self.shards = self.table.notes.get("shards", shards)

    def source(self, landing_dir: str) -> DataFrame:
        return (
            filter_usable(super().source(landing_dir))
            .withColumn("day", F.unix_date(F.to_date("moment")))
            .groupBy("symbol")
            .agg(
                F.max(ohlc.trade_struct()).alias("latest"),
                F.expr("min(struct(-day, moment, deal_id, price)).price AS day_open"),
                F.expr("max(struct(day, price)).price AS day_high"),
                F.expr("min(struct(-day, price)).price AS day_low"),
            )
            .select("symbol", "latest.*", "day_open", "day_high", "day_low")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumns(
            {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "shard": hash_bucket(self.shards, "symbol"),
            }
        )
        staged_df = stage(updates).frame
        self.table.upsert(
            staged_df, lambda df: get_latest_records(df, "symbol"), shards=self.shards
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id", "shard")
