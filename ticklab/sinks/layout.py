"""Helpers for partitioning output and writing Parquet tables."""

import logging

from pyspark.sql import DataFrame

from ticklab.operators.skew import hash_repartition
from ticklab.storage.scratch import observe_metrics

log = logging.getLogger(__name__)


def repartition_by_keys(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys``. If ``partitions`` is ``None``, the count adapts to the data size."""
    if partitions is not None and partitions < 1:
        raise ValueError(f"the partition count must be at least 1, not {partitions}")
    return hash_repartition(df, *keys, tasks=partitions)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_quarantine(rejects: DataFrame, path: str) -> int:
    """Overwrite the quarantine table with the rejected records and return the row count."""
    observed_df, observation = observe_metrics(rejects)
    observed_df.write.mode("overwrite").parquet(path)
    rejected_count = observation.get["rows"]
    log.info("quarantined %d rows in %s", rejected_count, path)
    return rejected_count
