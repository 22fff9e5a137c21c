"""Spark session configuration. The library accepts any session; the CLI builds its own here."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Reduce per-query overhead, since the jobs run many short queries. Results are unaffected.
DEFAULT_SETTINGS = {
    "spark.app.name": "ticklab",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where listing files on the driver is cheaper than a job."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one from ``DEFAULT_SETTINGS`` and ``overrides``."""
    builder = SparkSession.builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})})
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def overriding(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> AbstractContextManager:
    """Temporarily apply ``values`` to the settings that the user has not already set."""
    unset_keys = (key for key in values if spark.conf.get(key, None) is None)
    return overriding(spark, {key: values[key] for key in unset_keys})


def with_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> AbstractContextManager:
    """Temporarily set the shuffle partition count and disable AQE coalescing. No-op if ``None``."""
    if partitions is not None and partitions < 1:
        raise ValueError(f"the partition count must be at least 1, not {partitions}")
    overrides = {
        "spark.sql.shuffle.partitions": partitions,
        COALESCE_PARTITIONS_KEY: False,
    }
    return overriding(spark, overrides if partitions else {})
