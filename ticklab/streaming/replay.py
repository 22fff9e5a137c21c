"""Replay historical data through a streaming job to backfill its tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.clock import epoch_seconds
from ticklab.functions.hashing import hash_bucket
from ticklab.functions.numeric import floor_div
from ticklab.sources.archive import restore_tape
from ticklab.storage import files
from ticklab.storage.scratch import scratch_path
from ticklab.streaming.base import StreamJob


def _deliver_batches(job: StreamJob, replay_dir: str) -> None:
    """Move prepared batches to the landing directory in order, waiting for each to be processed."""
    landing_dir = f"{replay_dir}/landing"
    files.make_folder(job.spark, landing_dir)
    query = job.start(landing_dir)
    try:
        batch_names = files.child_names(job.spark, f"{replay_dir}/prepared")
        for name in sorted(
            batch_names, key=lambda name: int(name.removeprefix("batch="))
        ):
            files.publish(
                job.spark, f"{replay_dir}/prepared/{name}", f"{landing_dir}/{name}"
            )
            query.processAllAvailable()
    finally:
        query.stop()


def replay_rows(
    job: StreamJob, df: DataFrame, n_batches: int, order: Column | None = None
) -> None:
    """Replay ``df`` through a new job in ``n_batches`` equal-width ranges of the integer ``order``.

    ``order`` defaults to ``received_at`` in epoch seconds.
    """
    order_key = epoch_seconds("received_at") if order is None else order.cast("bigint")
    min_key, max_key = df.agg(F.min(order_key), F.max(order_key)).first()
    if min_key is None:
        return
    replay_dir = scratch_path(job.spark, "replay")
    batch_index = floor_div(order_key - min_key, (max_key - min_key) // n_batches + 1)
    df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
        f"{replay_dir}/prepared"
    )
    _deliver_batches(job, replay_dir)


def replay_tape(job: StreamJob, lines: DataFrame, n_batches: int) -> None:
    """Replay archived tape through a new job as whole files, hashed into ``n_batches`` batches."""
    replay_dir = scratch_path(job.spark, "replay")
    batched_lines = lines.withColumn("batch", hash_bucket(n_batches, "file_name"))
    restore_tape(batched_lines, f"{replay_dir}/prepared", by=["batch"])
    _deliver_batches(job, replay_dir)
