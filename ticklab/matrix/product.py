"""Sparse matrix multiplication as a join on the inner index followed by a sum per position.

The right operand is staged to determine its size. If small, it is broadcast; otherwise both sides
are shuffled, and inner indexes with too many terms for one task are split across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.matrix.cells import matrix, narrow_matrix
from ticklab.operators.skew import (
    balanced_join,
    fits_broadcast,
    hash_repartition,
    estimate_task_count,
)
from ticklab.storage.scratch import Sized, ensure_sized, stage

_LEFT_EXPRS = ("i", "j AS k", "v AS left_v")
_RIGHT_EXPRS = ("i AS k", "j", "v AS right_v")

# Up to this inner dimension, each row of the left operand is aggregated as one record.
_NARROW_THRESHOLD = 48


def _sum_of_terms() -> Column:
    return F.expr("coalesce(sum(left_v * right_v), 0) AS v")


def _nonzero_sums(terms: DataFrame) -> DataFrame:
    return terms.groupBy("i", "j").agg(_sum_of_terms()).where("v <> 0")


def validate_groups(groups: int) -> None:
    """Raise ``ValueError`` if the number of block groups is not positive."""
    if groups < 1:
        raise ValueError(f"the number of groups must be at least 1, not {groups}")


def join_terms(left: DataFrame, right: Sized, groups: int = 1) -> DataFrame:
    """Join cells ``(i, k)`` with cells ``(k, j)``, producing one row per multiplication."""
    if fits_broadcast(right):
        # A matrix row has at most one term per right-hand cell, so it fits in one task and its
        # terms can be summed without another shuffle.
        matched = left.join(F.broadcast(right.frame.select("k")), "k", "semi")
        left = hash_repartition(
            matched, "i", tasks=max(groups**2, estimate_task_count(matched))
        )
    return balanced_join(left, right, ["k"], least_tasks=groups**2)


def multiply(a: DataFrame, b: DataFrame | Sized, groups: int = 1) -> DataFrame:
    """Return the nonzero cells of ``a`` times ``b``.

    The terms are distributed over at least ``groups**2`` tasks. This does not replicate any cells,
    and hot indexes are split regardless of ``groups``.
    """
    validate_groups(groups)
    return _nonzero_sums(
        join_terms(
            a.selectExpr(*_LEFT_EXPRS), ensure_sized(b).select(*_RIGHT_EXPRS), groups
        )
    )


def project(cells: DataFrame, tag: str, projection: DataFrame | Sized) -> DataFrame:
    """Multiply the ``matrix`` of the raw cells with this tag by ``projection``.

    If ``projection`` can be broadcast and has few rows, a single shuffle both deduplicates
    positions and sums the terms. Otherwise this falls back to ``multiply``, with the same result.
    """
    projection = ensure_sized(projection)
    if fits_broadcast(projection):
        right = projection.frame.selectExpr(*_RIGHT_EXPRS)
        inner_keys = (
            right.select("k")
            .dropna()
            .coalesce(1)
            .distinct()
            .take(_NARROW_THRESHOLD + 1)
        )
        if 0 < len(inner_keys) <= _NARROW_THRESHOLD:
            left = narrow_matrix(
                cells, tag, sorted(row.k for row in inner_keys)
            ).selectExpr(*_LEFT_EXPRS)
            return _nonzero_sums(left.join(F.broadcast(right), "k"))
    return multiply(matrix(cells, tag), projection)


def multiply_vector(a: DataFrame, x: DataFrame | Sized) -> DataFrame:
    """Multiply ``a`` by the vector ``x``, returning ``v`` and ``n_cells`` for each nonempty row."""
    entries = ensure_sized(x).select("i AS k", "v AS right_v")
    terms = balanced_join(a.selectExpr(*_LEFT_EXPRS), entries, ["k"], "left")
    return terms.groupBy("i").agg(_sum_of_terms(), F.count("*").alias("n_cells"))


def multiply_chain(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Multiply several matrices from right to left, staging each intermediate product."""
    return multiply(first, multiply_chain(*others)) if others else first


def power(cells: DataFrame, exponent: int) -> DataFrame:
    """Raise a square matrix to a positive power by repeated squaring, without pruning cells."""
    if exponent < 1:
        raise ValueError(f"the exponent must be at least 1, not {exponent}")
    base = stage(cells)
    result = base.frame
    for bit in f"{exponent:b}"[1:]:
        staged = base if result is base.frame else stage(result)
        result = multiply(staged.frame, staged)
        if bit == "1":
            result = multiply(result, base)
    return result


def top_cells(cells: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest cells per row; Spark applies the limit before the shuffle."""
    rank_expr = "row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS place"
    return cells.selectExpr("i", rank_expr, "j", "v").where(F.col("place") <= top_n)


def with_column_norms(cells: DataFrame | Sized) -> DataFrame:
    """Add the Euclidean norm of each cell's column as ``length``."""
    cells = ensure_sized(cells)
    norms = cells.frame.groupBy("j").agg(F.expr("sqrt(sum(v * v)) AS length"))
    return balanced_join(cells.frame, cells.narrowed(norms), ["j"])


def gram(cells: DataFrame) -> DataFrame:
    """Return the upper triangle of the Gram matrix, with ``n_shared`` row counts and ``cosine``."""
    with_norms = stage(with_column_norms(cells))
    left = with_norms.frame.selectExpr(
        "j AS i", "i AS k", "v AS left_v", "length AS left_length"
    )
    return (
        join_terms(left, with_norms.select(*_RIGHT_EXPRS, "length AS right_length"))
        .where("i <= j")
        .groupBy("i", "j")
        .agg(
            _sum_of_terms(),
            F.count("*").alias("n_shared"),
            F.expr("max(left_length * right_length) AS scale"),
        )
        .where("v <> 0")
        .selectExpr(
            "i", "j", "v", "n_shared", "IF(i = j, 1D, try_divide(v, scale)) AS cosine"
        )
    )


def _prune_by_mask(operand: Sized, mask: Sized, index_col: str) -> Sized:
    """Filter a large operand to the mask's rows or columns, if those keys can be broadcast."""
    mask_keys = mask.select(index_col)
    if fits_broadcast(operand) or not fits_broadcast(mask_keys):
        return operand
    return stage(operand.frame.join(F.broadcast(mask_keys.frame), index_col, "semi"))


def multiply_masked(
    a: DataFrame | Sized, b: DataFrame | Sized, mask: DataFrame
) -> DataFrame:
    """Multiply ``a`` by ``b`` only at ``mask`` positions; return ``v``, ``n_terms`` and ``mask_v``.

    Each position scans the shorter of its row of ``a`` and its column of ``b`` and looks up the
    other operand, so neither the full product nor a hot row or column is ever expanded.
    """
    # A shuffle join reads its left side twice, so stage the mask before each one.
    staged_mask = stage(mask.select("i", "j", "v"))
    left = _prune_by_mask(ensure_sized(a).select(*_LEFT_EXPRS), staged_mask, "i")
    right = _prune_by_mask(ensure_sized(b).select(*_RIGHT_EXPRS), staged_mask, "j")
    for operand, index_col, size_col in (
        (left, "i", "row_size"),
        (right, "j", "column_size"),
    ):
        sizes = operand.frame.groupBy(index_col).agg(F.count("*").alias(size_col))
        staged_mask = stage(
            balanced_join(staged_mask.frame, sizes, [index_col], "left")
        )
    along_row = "row_size <= column_size AS along_row"
    positions = staged_mask.frame.selectExpr("i", "j", "v AS mask_v", along_row)

    def join_operands(
        condition: str, scan: Sized, scan_key: str, lookup: Sized, lookup_key: str
    ) -> DataFrame:
        selected = hash_repartition(
            positions.where(condition).select("i", "j"), "i", "j"
        )
        return balanced_join(
            balanced_join(selected, scan, [scan_key]), lookup, ["k", lookup_key]
        )

    return (
        join_operands("along_row", left, "i", right, "j")
        .unionByName(join_operands("NOT along_row", right, "j", left, "i"))
        .unionByName(positions.drop("along_row"), allowMissingColumns=True)
        .groupBy("i", "j")
        .agg(
            _sum_of_terms(),
            F.count("k").alias("n_terms"),
            F.max("mask_v").alias("mask_v"),
        )
    )
