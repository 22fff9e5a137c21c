"""Incrementally ingest a directory of tape files into a typed trades table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_bucket
from ticklab.jobs.result import JobResult
from ticklab.sinks.layout import write_quarantine
from ticklab.sources import tape
from ticklab.sources.lines import with_file_names, read_text
from ticklab.storage.scratch import scratch_scope, stage
from ticklab.storage.table import StoredTable

SCHEMA = (
    "file_name string, symbol string, moment timestamp_ntz, deal_id bigint, price double,"
    " trade_date date"
)

FILES_PER_LOAD = 10_000

_CONFIRMED, _LAST_LOAD = 0, 1


class _LoadTables:
    """The ``trades`` table and the ``files`` manifest, which lists the files in each load.

    File names are written first but count as loaded only once their trades are committed, so an
    interrupted load can simply be retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.trades = StoredTable(spark, f"{root}/trades", SCHEMA, "trade_date")
        schema = "file_name string, load int, state int"
        self.files = StoredTable(spark, f"{root}/files", schema, "state")

    @property
    def count(self) -> int:
        return self.trades.notes.get("loads", 0)

    def loaded(self, *states: int) -> DataFrame:
        return self.files.read(states or None).where(F.col("load") < self.count)

    def add(self, file_names: DataFrame, splits: DataFrame, source: str) -> int:
        """Load the given files and return the number of malformed lines."""
        confirmed = self.loaded(_LAST_LOAD).withColumn("state", F.lit(_CONFIRMED))
        pending = file_names.select("file_name", F.lit(self.count), F.lit(_LAST_LOAD))
        self.files.commit(confirmed.union(pending), [_LAST_LOAD])
        with scratch_scope():
            parsed = tape.parse_files(splits, source)
            rejected_count = write_quarantine(
                parsed.rejects, f"{self.root}/rejects/load={self.count}"
            )
            new_trades = parsed.trades.withColumn("trade_date", F.to_date("moment"))
            self.trades.commit(new_trades, loads=self.count + 1)
        for table in (self.files, self.trades):
            table.compact()
        return rejected_count


def ingest(
    spark: SparkSession, source: str, output: str, files_per_load: int = FILES_PER_LOAD
) -> JobResult:
    """Append trades from files not yet loaded to the table ``<output>/trades``.

    New files are committed in batches of about ``files_per_load``, and only one batch's paths are
    collected to the client at a time. Malformed lines go to ``<output>/rejects``. The result
    contains the full table.
    """
    tables = _LoadTables(spark, output)
    rejected_count = 0
    listing = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    listing = listing.selectExpr("path AS location", "_metadata.file_path AS path")
    new_files = stage(
        with_file_names(listing, source).join(tables.loaded(), "file_name", "anti")
    )
    num_batches = math.ceil(new_files.rows / files_per_load)
    for batch_id in range(num_batches):
        batch_files = new_files.frame.where(
            hash_bucket(num_batches, "file_name") == batch_id
        )
        if paths := [path for (path,) in batch_files.select("location").collect()]:
            rejected_count += tables.add(batch_files, read_text(spark, paths), source)
    return JobResult(tables.trades.read(), rejected_count)
