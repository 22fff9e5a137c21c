"""Low-rank matrix completion using alternating least squares (ALS).

Normal equations are aggregated per row or column before they are solved, so even a column that
holds a third of all cells does not cause task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import or_zero
from ticklab.matrix.arrays import matrix_to_arrow, arrow_to_matrix
from ticklab.matrix.spectral import truncated_svd
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Sized, Staged, stage

_MAX_SWEEPS = 200


@dataclass(frozen=True)
class Factors:
    """A model of cell ``(i, j)`` as the column's ``offset`` plus the dot product of two factors.

    ``rows`` has ``i`` and ``factor``, ``columns`` has ``j`` and ``factor``, and ``offsets`` has
    ``j`` and ``offset``.
    """

    rows: Sized
    columns: Sized
    offsets: Sized

    def predict(self, positions: DataFrame) -> DataFrame:
        """Add ``predicted``, using the offset for unseen rows and zero for unseen columns."""
        joined = balanced_join(
            positions, self.rows.select("i", "factor AS u"), ["i"], "left"
        )
        joined = balanced_join(
            joined, self.columns.select("j", "factor AS w"), ["j"], "left"
        )
        joined = balanced_join(joined, self.offsets, ["j"], "left")
        terms = F.zip_with("u", "w", lambda u, w: u * w)
        dot = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        predicted = or_zero("offset") + or_zero(dot)
        return joined.select(*positions.columns, predicted.alias("predicted"))


def _solve(
    batches: Iterator[pa.RecordBatch], rank: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    rows, columns = np.triu_indices(rank)
    for batch in batches:
        gram = np.empty((batch.num_rows, rank, rank))
        gram[:, rows, columns] = gram[:, columns, rows] = arrow_to_matrix(
            batch["gram"], len(rows)
        )
        target = arrow_to_matrix(batch["target"], rank)
        factor = np.linalg.solve(gram + penalty * np.eye(rank), target[..., None])[
            ..., 0
        ]
        error = batch["squares"].to_numpy() - (
            factor * (target + penalty * factor)
        ).sum(axis=1)
        yield pa.record_batch(
            {"key": batch["key"], "factor": matrix_to_arrow(factor), "error": error}
        )


def _fit_factors(
    cells: DataFrame,
    key: str,
    join_key: str,
    fixed_factors: Sized,
    rank: int,
    penalty: float,
) -> Staged:
    """Solve for each ``key``'s factor, given the ``fixed_factors`` indexed by ``join_key``."""
    v = F.col("v")
    factor = [F.get("factor", idx) for idx in range(rank)]
    gram = (F.sum(factor[a] * factor[b]) for a, b in zip(*np.triu_indices(rank)))
    solved = (
        balanced_join(cells, fixed_factors.select(join_key, "factor"), [join_key])
        .groupBy(F.col(key).alias("key"))
        .agg(
            F.array(*gram).alias("gram"),
            F.array(*(F.sum(entry * v) for entry in factor)).alias("target"),
            F.sum(v * v).alias("squares"),
        )
        .mapInArrow(
            partial(_solve, rank=rank, penalty=penalty),
            "key bigint, factor array<double>, error double",
        )
    )
    return stage(solved.withColumnRenamed("key", key), error=F.sum("error"))


def factorise(observed: DataFrame, rank: int, tolerance: float = 1e-3) -> Factors:
    """Fit factors of at most ``rank`` to ``observed`` cells; missing cells are unknown, not zero.

    Column factors are initialised from the leading singular vectors, so few sweeps are needed.
    Regularisation is proportional to the residual variance of the previous step. The fit converges
    when a sweep changes that variance by less than ``tolerance`` times the variance of the cells.
    """
    observed = stage(observed)
    offsets = stage(observed.frame.groupBy("j").agg(F.avg("v").alias("offset")))
    centred = stage(
        balanced_join(observed.frame, offsets, ["j"]).selectExpr(
            "i", "j", "v - offset AS v"
        ),
        variance=F.expr("avg(v * v)"),
        n_rows=F.approx_count_distinct("i", 0.1),
    )
    svd = truncated_svd(centred, rank, tolerance=0.05)
    rank = len(svd.values)
    if not rank:
        empty = observed.where("false").select("*", "array(0D) AS factor")
        return Factors(
            empty.select("i", "factor"), empty.select("j", "factor"), offsets
        )

    # Row factors have roughly unit variance, so the column factors are scaled to match the data.
    variance = centred.facts["variance"]
    scales = F.lit((svd.values / np.sqrt(centred.facts["n_rows"])).tolist())
    scaled = F.zip_with("loadings", scales, lambda loading, scale: loading * scale)
    col_factors = stage(svd.vectors.select("i", scaled).toDF("j", "factor"))
    min_noise = 1e-9 * variance
    noise = max(variance - (svd.values**2).sum() / centred.rows, min_noise)
    row_factors = _fit_factors(centred.frame, "i", "j", col_factors, rank, noise)
    for _ in range(_MAX_SWEEPS):
        col_factors = _fit_factors(
            centred.frame, "j", "i", row_factors, rank, noise * rank / variance
        )
        dof = max(
            centred.rows - rank * (row_factors.rows + col_factors.rows - rank),
            centred.rows / 10,
        )
        noise, prev_noise = max(col_factors.facts["error"] / dof, min_noise), noise
        row_factors = _fit_factors(centred.frame, "i", "j", col_factors, rank, noise)
        if abs(prev_noise - noise) < tolerance * variance:
            return Factors(
                row_factors.select("i", "factor"),
                col_factors.select("j", "factor"),
                offsets,
            )
    raise ArithmeticError(f"the factors did not settle in {_MAX_SWEEPS} sweeps")
