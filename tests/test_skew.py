"""Check that skew-aware joins match standard joins and split hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.support import LOW_MEMORY_CONF, frame, rows, settings
from ticklab.operators import skew
from ticklab.storage.scratch import stage


@pytest.fixture
def sides(spark):
    """Return join inputs skewed on key 0, with duplicates, null keys and unmatched keys."""
    left_rows = (
        [(0, n) for n in range(60)]
        + [(0, 0), (1, 1), (2, 2), (None, 3)]
        + [(7, 7)] * 40
    )
    right_rows = [(0, n) for n in range(40)] + [(1, 1), (1, 1), (3, 3), (None, 4)]
    return frame(spark, left_rows, "k int, a int"), frame(
        spark, right_rows, "k int, b int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_balanced_join_matches_standard_join(either_size, sides, how):
    left_df, right_df = sides
    assert rows(skew.balanced_join(left_df, right_df, ["k"], how)) == rows(
        left_df.join(right_df, "k", how)
    )


def test_balanced_join_splits_hot_key_across_partitions(spark, sides):
    with settings(spark, LOW_MEMORY_CONF):
        joined_df = skew.balanced_join(*sides, ["k"])
        partition_sizes = [
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_fits_broadcast_accounts_for_string_length(spark):
    short, long = (
        stage(frame(spark, [("x" * size,)], "text string")) for size in (10, 10_000)
    )
    with settings(spark, {skew.BROADCAST_BYTES: 1000}):
        assert skew.fits_broadcast(short) and not skew.fits_broadcast(long)


def test_task_count_depends_on_input_size_not_shuffle_partitions(spark):
    tiny, large = (
        stage(spark.range(n).select(F.xxhash64("id").alias("k"))) for n in (5, 500_000)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 8000}):
        assert skew.estimate_task_count(tiny.frame) == 2
        assert (
            skew.estimate_task_count(large.frame)
            == spark.sparkContext.defaultParallelism
        )
        with settings(spark, {skew.TASK_BYTES: 100_000}):
            assert (
                40
                <= skew.hash_repartition(large.frame, "k").rdd.getNumPartitions()
                <= 60
            )
