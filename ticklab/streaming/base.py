"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklab.operators.skew import task_count
from ticklab.session import with_default_settings
from ticklab.sources.tables import SCHEMAS
from ticklab.storage.scratch import scratch_scope
from ticklab.storage.table import StoredTable

RETAINED_VERSIONS = 100
"""A running job deletes its own superseded files once they are this many versions old."""


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the record with the highest ``batch_id`` for each key."""
    latest_record = F.max_by(F.struct(*df.columns), "batch_id").alias("newest")
    return df.groupBy(*keys).agg(latest_record).select("newest.*")


class StreamJob(ABC):
    """A job that watches a landing folder and stores its checkpoint and tables under ``root``.

    Spark may replay the last batch after a restart, so ``process`` must be idempotent. Files, or
    folders of files, must appear in the landing folder atomically, for example through a rename.
    """

    schema = SCHEMAS["deals"]
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables: list[StoredTable] = []

    def open_table(
        self, name: str, schema: str, partition: str, **options: Any
    ) -> StoredTable:
        """Open the table at ``<root>/<name>`` and register it in ``tables``."""
        path = f"{self.root}/{name}"
        self.tables.append(StoredTable(self.spark, path, schema, partition, **options))
        return self.tables[-1]

    def source(self, landing: str) -> DataFrame:
        """Return the input stream; by default, Parquet files with the declared ``schema``."""
        return self.spark.readStream.schema(self.schema).parquet(
            landing, recursiveFileLookup=True
        )

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed batch."""

    def start(self, landing: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with the ``trigger`` options, such as ``availableNow=True``."""
        writer = (
            self.source(landing)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        # The state partition count is fixed on the first run, and each batch commits all of them.
        with with_default_settings(
            self.spark, {"spark.sql.shuffle.partitions": task_count(self.spark)}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def set_aside(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write a batch's rows to a side table, overwriting any output from a failed attempt."""
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id)
        if (batch_id + 1) % RETAINED_VERSIONS == 0:
            for table in self.tables:
                table.expire(RETAINED_VERSIONS)
