"""Blocked multiplication of dense matrices using BLAS.

A join would produce one row per scalar multiplication. Instead, cells are packed into dense tiles
and each tile is replicated once per block of the other operand. The inner dimension is also split,
so per-task memory does not depend on the size of the matrices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.columns import explode_range, explode_literals
from ticklab.functions.hashing import hash_bucket
from ticklab.functions.numeric import floor_div, or_zero
from ticklab.matrix.product import validate_groups
from ticklab.operators.skew import hash_repartition
from ticklab.storage.scratch import stage

TILE_EDGE = 512
INNER_EDGE = 2048

# Number of tile products a task accumulates along the inner dimension before emitting cells.
_TILES_PER_STRIPE = 8

_TILE_KEY = ("is_left", "block", "k_block")
_TILE_SCHEMA = (
    "is_left boolean, block int, k_block int,"
    " places array<bigint>, ks array<bigint>, values array<double>"
)


@dataclass(frozen=True)
class Operands:
    """Both operands of a matrix product in one staged table, with their dimensions.

    ``cells`` has ``is_left``, the inner index ``k``, the outer index ``place`` and ``v``. The
    ``used_`` fields are approximate counts of distinct indexes.
    """

    cells: DataFrame
    n_rows: int
    n_cols: int
    used_rows: int
    used_cols: int
    used_inner: int

    @classmethod
    def of(cls, a: DataFrame, b: DataFrame) -> "Operands":
        """Stage the operands of ``a`` times ``b`` and compute their dimensions."""
        left = a.selectExpr("true AS is_left", "i AS place", "j AS k", "v")
        right = b.selectExpr("false AS is_left", "j AS place", "i AS k", "v")
        row = F.expr("IF(is_left, place, NULL)")
        column = F.expr("IF(is_left, NULL, place)")
        metrics = {
            "n_rows": or_zero(F.max(row) + 1),
            "n_cols": or_zero(F.max(column) + 1),
            "used_rows": F.approx_count_distinct(row, 0.1),
            "used_cols": F.approx_count_distinct(column, 0.1),
            "used_inner": F.approx_count_distinct("k", 0.1),
        }
        staged = stage(left.unionByName(right), **metrics)
        return cls(staged.frame, **{name: staged.facts[name] for name in metrics})


def _pack_tile(cells: pa.Table) -> pa.Table:
    outer_ids, row_pos = np.unique(cells["place"].to_numpy(), return_inverse=True)
    ks, col_pos = np.unique(cells["k"].to_numpy(), return_inverse=True)
    values = np.zeros((len(outer_ids), len(ks)))
    values[row_pos, col_pos] = cells["v"].to_numpy()
    key = {name: cells[name].slice(0, 1) for name in _TILE_KEY}
    return pa.table(
        key | {"places": [outer_ids], "ks": [ks], "values": [values.ravel()]}
    )


def _unpack_side(
    stripe: pa.Table, is_left: bool
) -> tuple[np.ndarray, dict[int, tuple]]:
    """Return one operand's sorted outer indexes and its tiles, keyed by inner block.

    Each tile is a tuple of its positions in the outer indexes, its inner indexes and its values.
    """
    tiles = stripe.filter(stripe["is_left"].to_numpy() == is_left)
    outer_ids, ks, values = (
        tiles[name].to_numpy() for name in ("places", "ks", "values")
    )
    unique_ids = np.unique(np.concatenate([np.empty(0, np.int64), *outer_ids]))
    return unique_ids, {
        k_block: (
            np.searchsorted(unique_ids, outer_ids[idx]),
            ks[idx],
            values[idx].reshape(-1, len(ks[idx])),
        )
        for idx, k_block in enumerate(tiles["k_block"].to_pylist())
    }


def _multiply_stripe(stripe: pa.Table) -> pa.Table:
    (row_ids, left), (col_ids, right) = _unpack_side(stripe, True), _unpack_side(
        stripe, False
    )
    total = np.zeros((len(row_ids), len(col_ids)))
    for k_block in sorted(left.keys() & right.keys()):
        (row_pos, left_ks, a), (col_pos, right_ks, b) = left[k_block], right[k_block]
        _, a_pos, b_pos = np.intersect1d(
            left_ks, right_ks, assume_unique=True, return_indices=True
        )
        total[np.ix_(row_pos, col_pos)] += a[:, a_pos] @ b[:, b_pos].T
    i = np.repeat(row_ids, len(col_ids))
    j = np.tile(col_ids, len(row_ids))
    return pa.table({"i": i, "j": j, "v": total.ravel()})


def dense_product(
    operands: Operands,
    groups: int = 1,
    tile_edge: int = TILE_EDGE,
    inner_edge: int = INNER_EDGE,
) -> DataFrame:
    """Multiply the operands tile by tile, keeping the zeros that tile products produce.

    Each operand is split into at least ``groups`` blocks, or more if a block would exceed
    ``tile_edge`` indexes. Indexes are hashed to blocks, so gaps and clusters do not cause skew.
    """
    validate_groups(groups)
    row_blocks, column_blocks = (
        max(1, min(groups, n_distinct), math.ceil(n_distinct / tile_edge))
        for n_distinct in (operands.used_rows, operands.used_cols)
    )
    inner_blocks = max(1, math.ceil(operands.used_inner / inner_edge))

    def select_by_side(left: Column | int, right: Column | int) -> Column:
        return F.when(F.col("is_left"), left).otherwise(right)

    bucketed = operands.cells.withColumns(
        {
            "block": hash_bucket(select_by_side(row_blocks, column_blocks), "place"),
            "k_block": hash_bucket(inner_blocks, "k"),
        }
    )
    block, other = F.col("block"), F.col("other")
    replicated_tiles = (
        hash_repartition(bucketed, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(_pack_tile, _TILE_SCHEMA)
        .withColumn("other", explode_range(select_by_side(column_blocks, row_blocks)))
        .withColumns(
            {"r": select_by_side(block, other), "c": select_by_side(other, block)}
        )
        .withColumn("stripe", floor_div("k_block", _TILES_PER_STRIPE))
    )
    stripe_sums = (
        hash_repartition(replicated_tiles, "r", "c", "stripe")
        .groupBy("r", "c", "stripe")
        .applyInArrow(_multiply_stripe, "i bigint, j bigint, v double")
    )
    if inner_blocks <= _TILES_PER_STRIPE:
        return stripe_sums
    return stripe_sums.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _nonnegative_index_operands(a: DataFrame, b: DataFrame) -> Operands:
    return Operands.of(*(cells.where("i >= 0 AND j >= 0") for cells in (a, b)))


def block_number(index_col: str, dim_size: int, groups: Column | int) -> Column:
    """Return an index's block when ``dim_size`` indexes are split into ``groups`` equal ranges."""
    block_size = floor_div(F.lit(max(dim_size, 1)).cast("bigint") - 1, groups) + 1
    return floor_div(index_col, block_size).cast("int")


def multiply_blocked(a: DataFrame, b: DataFrame, groups: int) -> DataFrame:
    """Return the nonzero cells of a dense product, with their ``row_block`` and ``col_block``.

    Rows and columns are each split into ``groups`` equal ranges. Negative indexes are skipped.
    """
    operands = _nonnegative_index_operands(a, b)
    return (
        dense_product(operands, groups)
        .where("v <> 0")
        .withColumn("row_block", block_number("i", operands.n_rows, groups))
        .withColumn("col_block", block_number("j", operands.n_cols, groups))
    )


def block_loads(a: DataFrame, b: DataFrame, grid_sizes: Sequence[int]) -> DataFrame:
    """Count input cells and multiplications per block for each grid size, including empty blocks.

    Cells are pre-aggregated by inner index and block, so an index joins at most one row per block.
    """
    validate_groups(min(grid_sizes))
    operands = _nonnegative_index_operands(a, b)
    exploded_sizes = explode_literals(sorted(set(grid_sizes)), "int")
    n_groups = F.col("n_groups")
    exploded_blocks = explode_range(n_groups)

    def count_cells(
        side_filter: str, dim_size: int, block_col: str, count_col: str
    ) -> DataFrame:
        return (
            operands.cells.where(side_filter)
            .withColumn("n_groups", exploded_sizes)
            .groupBy(
                "n_groups",
                "k",
                block_number("place", dim_size, n_groups).alias(block_col),
            )
            .agg(F.count("*").alias(count_col))
        )

    def replicate_totals(
        counts: DataFrame, block_col: str, count_col: str, other_col: str
    ) -> DataFrame:
        totals = counts.groupBy("n_groups", block_col).agg(
            F.sum(count_col).alias(count_col)
        )
        return totals.withColumn(other_col, exploded_blocks)

    a_counts = count_cells("is_left", operands.n_rows, "row_block", "a_cells")
    b_counts = count_cells("NOT is_left", operands.n_cols, "col_block", "b_cells")
    block_key = ["n_groups", "row_block", "col_block"]
    empty_blocks = (
        a.sparkSession.range(1, numPartitions=1)
        .select(exploded_sizes.alias("n_groups"))
        .withColumn("row_block", exploded_blocks)
        .withColumn("col_block", exploded_blocks)
    )
    return (
        a_counts.join(b_counts, ["n_groups", "k"])
        .selectExpr(*block_key, "a_cells * b_cells AS n_terms")
        .unionByName(
            replicate_totals(a_counts, "row_block", "a_cells", "col_block"),
            allowMissingColumns=True,
        )
        .unionByName(
            replicate_totals(b_counts, "col_block", "b_cells", "row_block"),
            allowMissingColumns=True,
        )
        .unionByName(empty_blocks, allowMissingColumns=True)
        .groupBy(*block_key)
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in ("a_cells", "b_cells", "n_terms")
            )
        )
    )
