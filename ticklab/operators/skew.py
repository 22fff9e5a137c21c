"""Skew-aware joins that stay balanced when one join key holds a large share of the rows.

Adaptive query execution (AQE) splits partitions by input size. It cannot detect that a key with a
hundred thousand rows on each side produces ten billion, so hot keys are detected and salted here.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from ticklab.functions.columns import explode_range
from ticklab.functions.hashing import hash_bucket
from ticklab.session import COALESCE_PARTITIONS_KEY
from ticklab.storage.scratch import Sized, Staged, ensure_sized, stage

BROADCAST_BYTES = "spark.ticklab.broadcastBytes"
"""Session setting: the maximum measured size at which a join side is broadcast."""

TASK_ROWS = "spark.ticklab.taskRows"
"""Session setting: the maximum join output rows per key before the key is split across tasks."""

TASK_BYTES = "spark.ticklab.taskBytes"
"""Session setting: the target bytes of stored input per task for expensive operations."""

_DEFAULTS = {BROADCAST_BYTES: 128 << 20, TASK_ROWS: 2_000_000, TASK_BYTES: 128 << 20}

_MIN_TASK_BYTES = 16 << 10

# Catalyst's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

SALT_COLUMNS = ("left_salt", "right_salt")

# Bounds the size of the broadcast hot key list. Any key outside the top 10,000 accounts for less
# than 1/10,000 of the work and is joined without salting.
_MAX_SALTED_KEYS = 10_000

_TINY_ROWS = 20_000


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a ticklab session setting, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def task_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = configured or spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def input_bytes(frame: DataFrame) -> int:
    """Sum the stored sizes of the source tables; at least ``_UNKNOWN_BYTES`` if any is unknown."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_task_count(*frames: DataFrame) -> int:
    """Estimate the task count for an expensive operation from the size of its source tables.

    Even modest inputs use all cores, and large inputs get enough tasks to keep each one small.
    Falls back to ``task_count`` if the size is unknown or AQE partition coalescing is disabled.
    """
    spark = frames[0].sparkSession
    size = sum(map(input_bytes, frames))
    if size >= _UNKNOWN_BYTES or spark.conf.get(COALESCE_PARTITIONS_KEY) != "true":
        return task_count(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / _MIN_TASK_BYTES)
    )
    # Use at least two partitions: with one, Spark would also skip all downstream shuffles.
    return max(2, parallelism, math.ceil(size / get_setting(spark, TASK_BYTES)))


def hash_repartition(
    frame: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Hash-partition for a compute-heavy operation; ``tasks`` defaults to ``estimate_task_count``.

    An explicit partition count prevents AQE from coalescing the small partitions.
    """
    return frame.repartition(tasks or estimate_task_count(frame), *keys)


def fits_broadcast(side: Sized) -> bool:
    """Return whether the measured size is within the broadcast threshold."""
    return side.size_bytes <= get_setting(side.frame.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(side: Sized) -> DataFrame:
    """Hint a broadcast join if ``side`` fits, else sort-merge. Only for joins without hot keys."""
    return F.broadcast(side.frame) if fits_broadcast(side) else side.frame.hint("merge")


def coalesce_if_tiny(lookup: Sized) -> DataFrame:
    """Coalesce a tiny lookup table to one partition so it can be grouped without a shuffle."""
    return lookup.frame.coalesce(1) if lookup.rows <= _TINY_ROWS else lookup.frame


def find_hot_keys(counts: DataFrame, keys: Sequence[str], split_right: bool) -> Staged:
    """Find keys whose join output is too large for one task, and each side's salt bucket count.

    ``counts`` has ``n_left`` and ``n_right`` per key. The result has ``left_parts`` and
    ``right_parts``, chosen to minimise row replication.
    """
    spark = counts.sparkSession
    task_rows = get_setting(spark, TASK_ROWS)
    n_left = F.greatest("n_left", F.lit(1.0))
    n_right = F.greatest("n_right", F.lit(1.0))
    n_joined = n_left * n_right
    n_parts = F.least(F.ceil(n_joined / task_rows), F.lit(4 * task_count(spark)))
    ideal_left_parts = (
        F.round(F.sqrt(n_parts * n_left / n_right)) if split_right else n_parts
    )
    left_parts = F.greatest(F.lit(1), F.least(n_parts, ideal_left_parts)).cast("int")
    right_parts = F.ceil(n_parts / left_parts).cast("int")
    hot_keys = (
        counts.where(n_joined > task_rows)
        .orderBy(n_joined.desc(), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    return stage(
        hot_keys.select(
            *keys, left_parts.alias("left_parts"), right_parts.alias("right_parts")
        ),
        most_parts=F.max(F.col("left_parts") * F.col("right_parts")),
    )


def salt_hot_keys(
    frame: DataFrame, hot_keys: Sized, keys: Sequence[str], side: str
) -> DataFrame:
    """Assign each hot key row one salt for its side and replicate it for the other side's salts.

    Adds ``SALT_COLUMNS``. Only exact-typed columns are hashed: a floating-point sum may differ in
    its last bit when a lost task is recomputed, and the salt must stay the same across retries.
    """
    other_side = "right" if side == "left" else "left"
    exact_types = IntegralType | StringType | DateType | TimestampNTZType
    hash_cols = [
        field.name for field in frame.schema if isinstance(field.dataType, exact_types)
    ]
    side_parts, other_parts = (
        F.coalesce(f"{name}_parts", F.lit(1)) for name in (side, other_side)
    )
    return frame.join(F.broadcast(hot_keys.frame), list(keys), "left").select(
        *frame.columns,
        hash_bucket(side_parts, *hash_cols).alias(f"{side}_salt"),
        explode_range(other_parts).alias(f"{other_side}_salt"),
    )


def key_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per join key on each side as ``n_left`` and ``n_right``."""
    indicators = left.selectExpr(*keys, "1 AS n_left", "0 AS n_right").unionByName(
        right.selectExpr(*keys, "0 AS n_left", "1 AS n_right")
    )
    return indicators.groupBy(*keys).agg(
        F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame | Sized,
    keys: Sequence[str],
    how: str = "inner",
    least_tasks: int = 1,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that spreads hot keys across tasks.

    ``right`` is measured and broadcast if it fits. Otherwise both sides are shuffled into at least
    ``least_tasks`` partitions, and hot keys are salted.
    """
    right, keys = ensure_sized(right), list(keys)
    if fits_broadcast(right):
        return left.join(F.broadcast(right.frame), keys, how)

    hot_keys = find_hot_keys(
        key_counts(left, right.frame, keys), keys, split_right=how == "inner"
    )
    tasks = max(
        least_tasks,
        estimate_task_count(left, right.frame),
        hot_keys.facts["most_parts"] or 0,
    )
    sides = {"left": left, "right": right.frame}
    if hot_keys.rows:
        sides = {
            side: salt_hot_keys(df, hot_keys, keys, side) for side, df in sides.items()
        }
        keys += SALT_COLUMNS
    left_df, right_df = (
        hash_repartition(df, *keys, tasks=tasks) for df in sides.values()
    )
    return left_df.join(right_df.hint("merge"), keys, how).drop(*SALT_COLUMNS)
