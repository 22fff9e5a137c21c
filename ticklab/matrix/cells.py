"""Clean and deduplicate raw cells into matrices with one finite, nonzero value per position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import is_finite

TRANSPOSE_EXPRS = ("j AS i", "i AS j", "v")


def _max_finite_per_position(cells: DataFrame, *key_cols: str) -> DataFrame:
    return cells.where(is_finite("v")).groupBy(*key_cols).agg(F.max("v").alias("v"))


def stored_cells(cells: DataFrame, tag: str) -> DataFrame:
    """Return the maximum finite value per position for ``tag``, including zeros."""
    return _max_finite_per_position(cells.where(F.col("tag") == tag), "i", "j")


def matrix(cells: DataFrame, tag: str) -> DataFrame:
    """Return the nonzero ``stored_cells``."""
    return stored_cells(cells, tag).where("v <> 0")


def narrow_matrix(cells: DataFrame, tag: str, columns: Sequence[int]) -> DataFrame:
    """Return a few columns of ``matrix``, partitioned by row for downstream row-wise operations.

    Each matrix row is shuffled as one record per task, regardless of duplicate positions.
    """
    selected = cells.where(
        (F.col("tag") == tag) & F.col("j").isin(*columns) & is_finite("v")
    )
    max_exprs = (
        F.expr(f"struct(bigint({column}) AS j, max(IF(j = {column}, v, NULL)) AS v)")
        for column in columns
    )
    rows = selected.groupBy("i").agg(F.array(*max_exprs).alias("row"))
    return rows.select("i", F.inline("row")).where("v <> 0")


def vector(cells: DataFrame, tag: str) -> DataFrame:
    """Return the equivalent of ``stored_cells`` for a vector, keyed by ``i`` only."""
    return _max_finite_per_position(cells.where(F.col("tag") == tag), "i")


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return cells.selectExpr(*TRANSPOSE_EXPRS)


def shape_stats(cells: DataFrame) -> DataFrame:
    """Compute each tag's shape, density and maximum row and column counts from its nonzero cells.

    This replaces a size metadata file and helps choose between the sparse and blocked products.
    """
    return (
        _max_finite_per_position(cells, "tag", "i", "j")
        .where("v <> 0")
        .groupingSets([["tag", "i"], ["tag", "j"]], "tag", "i", "j")
        .agg(F.count("*").alias("n"))
        .groupBy("tag")
        .agg(
            F.expr("max(i) + 1 AS n_rows"),
            F.expr("max(j) + 1 AS n_cols"),
            F.expr("sum(n) FILTER (WHERE j IS NULL) AS n_cells"),
            F.expr("max(n) FILTER (WHERE j IS NULL) AS max_row_cells"),
            F.expr("max(n) FILTER (WHERE i IS NULL) AS max_col_cells"),
        )
        .withColumn("density", F.expr("try_divide(n_cells, double(n_rows) * n_cols)"))
    )


def latest_values(versions: DataFrame, *by: str) -> DataFrame:
    """Return the latest value per position, ordered by ``changed_at`` and then ``change_id``.

    Non-finite values are ignored, and unversioned rows count as the oldest. Zeros are kept as
    tombstones, so that a late-arriving older change cannot restore a cleared cell.
    """
    return (
        versions.where(is_finite("v"))
        .groupBy("i", "j", *by)
        .agg(F.max(F.struct("changed_at", "change_id", "v")).alias("latest"))
        .select("i", "j", *by, "latest.*")
    )
