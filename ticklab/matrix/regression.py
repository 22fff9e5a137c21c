"""Ridge regression of a vector on the columns of a matrix."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_bucket
from ticklab.functions.numeric import or_zero
from ticklab.matrix.arrays import PARTIAL_SUM_SCHEMA, to_partial_sum, collect_sum
from ticklab.matrix.cells import TRANSPOSE_EXPRS
from ticklab.matrix.iterative import linear_map
from ticklab.operators.skew import balanced_join, hash_repartition, task_count
from ticklab.storage.scratch import Sized, stage

MAX_DIRECT_ORDER = 1024
"""Up to this many columns (8 MB), the normal equations are solved directly, not iteratively."""

_BLOCK_CELLS = 1 << 21

# The conjugate gradient solver stops once the squared residual norm has shrunk by this factor.
_CONVERGENCE_TOLERANCE = 1e-30

# The solver has stalled if the residual reaches no new minimum for this many steps.
_MAX_STALLED_STEPS = 200

# A fit that leaves less than this fraction of the variance unexplained has lost precision to
# rounding. One step of iterative refinement on its residuals recovers it.
_CLOSE_FIT_TOLERANCE = 1e-8


def _solve_directly(
    x: Sized, columns: DataFrame, n_examples: int, penalty: float
) -> DataFrame:
    """Sum the normal equations over blocks of rows in one pass, and solve them on the client."""
    stats = columns.toArrow().sort_by("j")
    col_ids = stats["j"].to_numpy()
    means = stats["mean"].to_numpy()

    def compute_partial_gram(cells: pa.Table) -> pa.Table:
        row_ids, row_pos = np.unique(cells["i"].to_numpy(), return_inverse=True)
        block = np.zeros((len(row_ids), len(col_ids)))
        block[row_pos, np.searchsorted(col_ids, cells["j"].to_numpy())] = cells[
            "v"
        ].to_numpy()
        block -= means
        return pa.table(to_partial_sum(np.append(block.T @ block, len(row_ids))))

    spark = columns.sparkSession
    n_blocks = max(
        math.ceil(n_examples * len(col_ids) / _BLOCK_CELLS), 4 * task_count(spark)
    )
    partitioned = hash_repartition(
        x.frame.select("i", "j", "v", hash_bucket(n_blocks, "i").alias("block")),
        "block",
    )
    totals = collect_sum(
        partitioned.groupBy("block").applyInArrow(
            compute_partial_gram, PARTIAL_SUM_SCHEMA
        )
    )
    n_empty_rows = n_examples - totals[-1]
    gram = totals[:-1].reshape(len(col_ids), -1) + n_empty_rows * np.outer(means, means)
    solution = np.linalg.solve(
        gram + penalty * np.eye(len(col_ids)), stats["target"].to_numpy()
    )
    return spark.createDataFrame(pa.table({"j": col_ids, "coefficient": solution}))


def _solve_iteratively(
    x: Sized, columns: DataFrame, n_examples: int, penalty: float
) -> DataFrame:
    """Solve the normal equations by the conjugate gradient method, keeping vectors distributed.

    ``w`` holds the current weights, ``r`` the residual, ``p`` the search direction and ``ap`` the
    system matrix times ``p``.
    """
    w, r, p, ap, mean = map(F.col, ("w", "r", "p", "ap", "mean"))
    residual_metrics = {"rr": F.sum(r * r), "mean_r": F.sum(mean * r)}
    initial = columns.selectExpr(
        "j AS i", "mean", "0D AS w", "target AS r", "target AS p"
    )
    state = stage(initial, **residual_metrics)
    rr = state.facts["rr"]
    mean_p = state.facts["mean_r"]
    vectors = state.frame
    rr_threshold = _CONVERGENCE_TOLERANCE * rr
    min_rr = rr
    stalled_steps = 0
    with linear_map(x) as matvec, linear_map(x.select(*TRANSPOSE_EXPRS)) as rmatvec:
        while rr > rr_threshold:
            uncentred = rmatvec(matvec(vectors, ["p"]), ["p"]).withColumnRenamed(
                "p", "ap"
            )
            adjusted_ap = ap - n_examples * mean_p * mean + penalty * p
            with_ap = stage(
                vectors.join(uncentred, "i").withColumn("ap", adjusted_ap),
                curvature=F.sum(p * ap),
            )
            state.discard()
            alpha = rr / with_ap.facts["curvature"]
            updated = with_ap.frame.withColumns(
                {"w": w + alpha * p, "r": r - alpha * ap}
            )
            state = stage(updated.drop("ap"), **residual_metrics)
            with_ap.discard()
            beta, rr = state.facts["rr"] / rr, state.facts["rr"]
            mean_p = state.facts["mean_r"] + beta * mean_p
            vectors = state.frame.withColumn("p", r + beta * p)
            min_rr, stalled_steps = min(min_rr, rr), (
                0 if rr < min_rr else stalled_steps + 1
            )
            if stalled_steps == _MAX_STALLED_STEPS:
                raise ArithmeticError(
                    f"the ridge fit made no progress in {_MAX_STALLED_STEPS} steps"
                )
    return vectors.selectExpr("i AS j", "w AS coefficient")


def _column_stats(x: DataFrame, n_examples: int) -> Sized:
    mean = F.sum("v") / n_examples
    is_dense = F.count("*") == n_examples
    target = F.expr("sum(v * y) AS target")
    return stage(x.groupBy("j").agg(mean.alias("mean"), target, is_dense.alias("full")))


def _residuals(x: DataFrame, y: DataFrame, coefficients: Sized) -> tuple[Sized, float]:
    """Return each example's residual and the root mean square error (RMSE).

    Deriving the RMSE from the normal equations would save a pass but risks catastrophic
    cancellation.
    """
    negated_terms = balanced_join(x, coefficients, ["j"]).selectExpr(
        "i", "-v * coefficient AS y"
    )
    residuals = stage(
        y.unionByName(negated_terms).groupBy("i").agg(F.sum("y").alias("y")),
        mean=or_zero(F.avg("y")),
        deviation=or_zero(F.stddev_pop("y")),
    )
    # The intercept absorbs the mean.
    centred = residuals.frame.withColumn("y", F.col("y") - residuals.facts["mean"])
    return residuals.narrowed(centred), residuals.facts["deviation"]


def ridge(
    cells: DataFrame,
    target: DataFrame,
    penalty: float = 1.0,
    max_direct_order: int = MAX_DIRECT_ORDER,
) -> DataFrame:
    """Fit ``target[i]`` as an intercept plus a weighted sum of row ``i``; missing cells are zero.

    Each entry of ``target`` is a training example. The L2 penalty applies to the coefficients but
    not the intercept. Returns ``j`` and ``coefficient`` for each used column, with ``intercept``,
    ``n_examples`` and ``rmse`` repeated in every row.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    y = stage(target, mean=or_zero(F.avg("v")), variance=or_zero(F.var_pop("v")))
    n_examples = max(y.rows, 1)
    centred = y.frame.select("i", (F.col("v") - y.facts["mean"]).alias("y"))
    raw = stage(balanced_join(cells, y.narrowed(centred), ["i"]))
    raw_stats = _column_stats(raw.frame, n_examples)
    # A dense column may have a huge mean relative to its variance, and centring it adds no cells.
    shifted = balanced_join(
        raw.frame, raw_stats.select("j", "IF(full, mean, 0) AS shift"), ["j"]
    )
    x = raw.narrowed(shifted.selectExpr("i", "j", "v - shift AS v", "y"))
    stats = _column_stats(x.frame, n_examples)
    solve = _solve_directly if stats.rows <= max_direct_order else _solve_iteratively
    if stats.rows:
        coefficients = solve(x, stats.frame, n_examples, penalty)
    else:
        coefficients = stats.frame.selectExpr("j", "0D AS coefficient")

    residuals, rmse = _residuals(x.frame, centred, stats.narrowed(coefficients))
    if rmse**2 < _CLOSE_FIT_TOLERANCE * y.facts["variance"]:
        residual_stats = _column_stats(
            balanced_join(x.frame.drop("y"), residuals, ["i"]), n_examples
        )
        gradient = F.col("target") - penalty * F.col("coefficient")
        refinement_stats = residual_stats.frame.join(coefficients, "j").withColumn(
            "target", gradient
        )
        with_corrections = coefficients.unionByName(
            solve(x, refinement_stats, n_examples, penalty)
        )
        coefficients = with_corrections.groupBy("j").agg(
            F.sum("coefficient").alias("coefficient")
        )

    (offset,) = (
        coefficients.join(raw_stats.frame, "j")
        .agg(or_zero(F.expr("sum(coefficient * mean)")))
        .first()
    )
    return coefficients.withColumns(
        {
            "intercept": F.lit(y.facts["mean"] - offset),
            "n_examples": F.lit(y.rows).cast("bigint"),
            "rmse": F.lit(rmse),
        }
    )
