"""Tests for physical plan properties that affect performance at scale."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    LOW_MEMORY_CONF,
    find_shuffle_exchanges,
    rows,
    settings,
    to_coo_df,
    written_plans,
)
from ticklab.matrix import product, sketches
from ticklab.operators.skew import BROADCAST_BYTES
from ticklab.plans import candles, correlations, indicators, matrices
from ticklab.storage.scratch import stage


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_session_candles_use_one_pruned_scan_and_one_shuffle(
    spark, generated_tables, plan_of
):
    plan = plan_of(candles.session_candles(spark, generated_tables))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "partial_min" in plan and "Python" not in plan
    assert "GreaterThanOrEqual(moment" in plan and "LessThanOrEqual(moment" in plan
    assert (
        "struct<deal_id:bigint,symbol:string,moment:timestamp_ntz,price:double>" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        indicators.candle_returns,
        correlations.market_correlation,
        correlations.correlation_by_width,
        matrices.blocked_matrix_product,
        matrices.product_row_top_k,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(
    spark, generated_tables, plan_of, query
):
    plan = plan_of(query(spark, generated_tables))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_matrix_is_broadcast_only_within_size_threshold(
    spark, generated_tables, plan_of
):
    broadcast_join_pattern = r"BroadcastHashJoin \[k#\d+L\], \[k#\d+L\], Inner"
    default_plan = plan_of(matrices.sparse_matrix_product(spark, generated_tables))
    assert (
        re.search(broadcast_join_pattern, default_plan)
        and "EqualTo(tag,A)" in default_plan
    )
    with settings(spark, LOW_MEMORY_CONF):
        low_memory_plan = plan_of(
            matrices.sparse_matrix_product(spark, generated_tables)
        )
    assert not re.search(broadcast_join_pattern, low_memory_plan)
    assert re.search(r"SortMergeJoin \[k#\d+L, left_salt", low_memory_plan)


def test_tall_matrix_projection_shuffles_once_by_row_index(
    spark, generated_tables, plan_of
):
    plan = plan_of(matrices.tall_matrix_projection(spark, generated_tables))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L, \d+\)", plan) == ["i"]
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_max" in plan


def test_similar_columns_adds_no_shuffles_above_broadcast_threshold(spark):
    matrix_df = to_coo_df(spark, np.kron(np.eye(40), [[1, 2, 1], [1, 2, -1]]))

    def count_shuffles(broadcast_bytes: int) -> int:
        conf = {
            BROADCAST_BYTES: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with settings(spark, conf), written_plans() as plans:
            result = stage(sketches.similar_columns(matrix_df, 0.7))
        assert rows(result.frame, "i", "j") == [(i, i + 1) for i in range(0, 120, 3)]
        return sum(len(list(find_shuffle_exchanges(plan))) for plan in plans)

    assert count_shuffles(1000) <= count_shuffles(1_000_000)


def test_multiply_masked_computes_mask_once(spark):
    ones_df = to_coo_df(spark, np.ones((3, 3)))
    mask_df = spark.range(3).selectExpr("id AS i", "id AS j", "1D AS v")
    with settings(spark, LOW_MEMORY_CONF), written_plans() as plans:
        result = stage(product.multiply_masked(ones_df, ones_df, mask_df))
    assert rows(result.frame, "i", "j", "v") == [(i, i, 3.0) for i in range(3)]
    assert sum(plan.toString().count("Range (") for plan in plans) == 1


def test_small_mask_avoids_shuffling_large_matrices(spark, plan_of):
    ones_df = to_coo_df(spark, np.ones((30, 30)))
    mask_df = to_coo_df(spark, np.eye(2))
    with settings(spark, {BROADCAST_BYTES: 10_000}):
        result_df = product.multiply_masked(ones_df, ones_df, mask_df)
    assert "SortMergeJoin" not in plan_of(result_df)
    assert rows(result_df, "i", "j", "v", "n_terms") == [
        (0, 0, 30.0, 30),
        (1, 1, 30.0, 30),
    ]
