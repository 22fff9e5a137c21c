"""A table with the latest version of every trade."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticklab.jobs.deliveries import (
    FeedProgress,
    iter_date_batches,
    id_range,
    id_distribution_stats,
    estimate_ids_per_day,
    is_on_dates,
)
from ticklab.operators.trades import (
    VERSION_ORDER,
    is_usable,
    latest_versions,
    filter_unusable,
    filter_usable,
)
from ticklab.storage.table import StoredTable

SCHEMA = (
    "deal_id bigint, symbol string, moment timestamp_ntz, price double, volume bigint,"
    " received_at timestamp_ntz, first_received_at timestamp_ntz, n_messages bigint, id_range int"
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    aggregates = [
        F.min("first_received_at").alias("first_received_at"),
        F.sum("n_messages").alias("n_messages"),
        F.max("id_range").alias("id_range"),
    ]
    return latest_versions(versions, ["volume"], aggregates)


class TradeStore:
    """The table ``<root>/trades``, with invalid messages quarantined under ``<root>/rejects``.

    An amendment may change a trade's date, so the table is partitioned by id range. Ids increase
    over time and each range covers about a day, so a delivery rewrites only a few partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.table = StoredTable(spark, f"{root}/trades", SCHEMA, "id_range")

    def upsert(
        self, feed: DataFrame, per_commit: int = 1, part: int | None = None
    ) -> None:
        """Upsert new messages from the feed, or from one ``part`` of it; see ``FeedProgress``.

        A larger ``per_commit`` makes a backlog cheaper to process without changing the result.
        """
        progress = FeedProgress(self.table, part)
        pending = progress.pending(feed)
        if range_size := self.table.notes.get("range_size"):
            self._quarantine(pending, part)
        else:
            in_first_commit = is_usable() & is_on_dates(
                "delivery", progress.new_days()[:per_commit]
            )
            observation = Observation()
            id_stats = id_distribution_stats(in_first_commit).alias("spread")
            self._quarantine(pending.observe(observation, id_stats), part)
            range_size = estimate_ids_per_day(observation.get["spread"])

        messages = filter_usable(pending).select(
            "deal_id", *VERSION_ORDER, "volume", "delivery"
        )
        partition_expr = id_range(range_size)
        for days, batch, affected_partitions in iter_date_batches(
            messages, "delivery", per_commit, partition_expr
        ):
            versions = batch.withColumns(
                {
                    "first_received_at": F.col("received_at"),
                    "n_messages": F.lit(1).cast("bigint"),
                    "id_range": partition_expr,
                }
            )
            metadata = progress.notes_after(days)
            self.table.upsert(
                versions,
                _get_latest_versions,
                affected_partitions,
                range_size=range_size,
                **metadata,
            )

    def _quarantine(self, pending: DataFrame, part: int | None) -> None:
        rejects = filter_unusable(pending).withColumn(
            "part", F.lit(-1 if part is None else part)
        )
        writer = rejects.write.option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        )
        writer.partitionBy("delivery", "part", "n_applied").parquet(
            f"{self.root}/rejects"
        )

    def read(self) -> DataFrame:
        """Return one row per trade, including its first-received timestamp and message count."""
        return self.table.read().drop("id_range")
