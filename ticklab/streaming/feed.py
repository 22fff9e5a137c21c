"""Incremental ingestion of feed files for daily jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticklab.sources.tables import SCHEMAS

# By default, Spark ignores a new file whose timestamp is a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"


def process_new_files(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn`` with the messages from new files under ``landing_dir`` and the batch ID.

    Processed files are tracked in ``<root>/checkpoint`` and never reread, so data may arrive in any
    number of files at any time. An interrupted batch is replayed on restart.
    """
    reader = spark.readStream.schema(SCHEMAS["deals"]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    feed = reader.parquet(landing_dir, recursiveFileLookup=True)
    writer = feed.writeStream.option(
        "checkpointLocation", f"{root}/checkpoint"
    ).foreachBatch(batch_fn)
    writer.trigger(availableNow=True).start().awaitTermination()
