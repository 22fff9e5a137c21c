"""Mergeable summary statistics for paired return series.

*Moments* consist of ``n_returns``, each side's mean, centred sum of squares, minimum and maximum
return, the centred sum of products, and a flag for a zero previous close. Centred sums avoid the
catastrophic cancellation of raw sums of squares; the minimum and maximum give an exact test for
constant returns.

A *summary* of a segment of aligned closes adds ``n_shared`` and each side's first and last close,
which are used to compute the return across the boundary between two segments.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklab.functions.numeric import or_zero, pearson, relative_change

SIDES = (1, 2)

MOMENTS_SCHEMA = (
    "n_returns bigint, mean1 double, mean2 double, squares1 double, squares2 double,"
    " least1 double, least2 double, greatest1 double, greatest2 double, products double,"
    " hit_zero boolean"
)
SUMMARY_SCHEMA = f"{MOMENTS_SCHEMA}, n_shared bigint, first1 double, first2 double, last1 double, last2 double"


def correlation() -> Column:
    """Return the Pearson ``correlation``; null after a zero close or if either side is constant."""
    is_defined = F.expr("NOT hit_zero AND least1 < greatest1 AND least2 < greatest2")
    return F.when(is_defined, pearson("products", "squares1", "squares2")).alias(
        "correlation"
    )


def moments_of_runs(
    x: np.ndarray, y: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the moments, excluding ``hit_zero``, for consecutive runs of paired returns."""
    non_empty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[non_empty]

    def reduce_runs(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.full(len(lengths), np.nan)
        result[non_empty] = operation.reduceat(values, starts)
        return result

    moments, centred = {"n_returns": lengths}, []
    for side, values in zip(SIDES, (x, y)):
        mean = reduce_runs(np.add, values) / np.maximum(lengths, 1)
        centred.append(values - np.repeat(mean, lengths))
        moments[f"mean{side}"] = mean
        moments[f"squares{side}"] = reduce_runs(np.add, centred[-1] ** 2)
        moments[f"least{side}"] = reduce_runs(np.minimum, values)
        moments[f"greatest{side}"] = reduce_runs(np.maximum, values)
    moments["products"] = reduce_runs(np.add, centred[0] * centred[1])
    return moments


def pool_moments(
    moments_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Combine the moments of disjoint sets of returns (Chan, Golub and LeVeque, 1979)."""
    n = F.col("n_returns")
    key_window = Window.partitionBy(*keys)
    total = F.sum(n)
    offsets, pooled_aggs = {}, []
    for side in SIDES:
        mean, squares, offset = (
            F.col(f"{name}{side}") for name in ("mean", "squares", "offset")
        )
        weighted = F.sum(n * mean)
        offsets[f"offset{side}"] = mean - F.try_divide(
            weighted.over(key_window), total.over(key_window)
        )
        pooled_aggs += [
            F.try_divide(weighted, total).alias(f"mean{side}"),
            F.sum(squares + n * offset * offset).alias(f"squares{side}"),
            F.min(f"least{side}").alias(f"least{side}"),
            F.max(f"greatest{side}").alias(f"greatest{side}"),
        ]
    return (
        moments_df.withColumns(offsets)
        .groupBy(*keys)
        .agg(
            total.alias("n_returns"),
            *pooled_aggs,
            F.expr("sum(products + n_returns * offset1 * offset2) AS products"),
            F.expr("bool_or(hit_zero) AS hit_zero"),
            *extra_aggs,
        )
    )


def _boundary_moments() -> dict[str, Column]:
    """Build the moments of the single return between the previous segment and the current one."""
    zero = F.lit(0.0)
    boundary_cols = {
        "n_returns": F.expr("bigint(previous1 IS NOT NULL)"),
        "n_shared": F.expr("0L"),
        "products": zero,
        "hit_zero": F.expr("previous1 <=> 0 OR previous2 <=> 0"),
    }
    for side in SIDES:
        boundary_return = relative_change(f"first{side}", f"previous{side}")
        boundary_cols |= {
            f"{name}{side}": boundary_return for name in ("mean", "least", "greatest")
        }
        boundary_cols[f"squares{side}"] = zero
    return boundary_cols


def _with_boundary_moments(
    summaries: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Emit two rows per segment: its moments and its boundary return's (``n_shared`` = 0)."""
    window = Window.partitionBy(*keys).orderBy("segment")
    lag_cols = {f"previous{side}": F.lag(f"last{side}").over(window) for side in SIDES}
    boundary = _boundary_moments()
    moments = F.array(
        F.struct(*boundary),
        F.struct(*(value.alias(name) for name, value in boundary.items())),
    )
    return summaries.withColumns(lag_cols).select(
        *keys, "segment", *extra_cols, F.inline(moments)
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge segment summaries, in ``segment`` order, into one summary per key.

    The output ``segment`` is the key's last. The input has one row per segment, not per return.
    """
    endpoint_aggs = {f"first{side}": F.min_by for side in SIDES}
    endpoint_aggs |= {f"last{side}": F.max_by for side in SIDES}
    return pool_moments(
        _with_boundary_moments(summaries, keys, *endpoint_aggs),
        keys,
        F.sum("n_shared").alias("n_shared"),
        *(
            agg_fn(name, "segment").alias(name)
            for name, agg_fn in endpoint_aggs.items()
        ),
        F.max("segment").alias("segment"),
    )


class PrecedingMoments:
    """Pools moments over a window's preceding rows, each of which summarises ``size`` values."""

    def __init__(self, size: str, window: WindowSpec) -> None:
        self._size = F.col(size)
        self.rows = window.rowsBetween(Window.unboundedPreceding, -1)

    def count(self) -> Column:
        """Return the number of values summarised by the preceding rows."""
        return or_zero(F.sum(self._size).over(self.rows))

    def mean(self, mean_col: str) -> Column:
        """Return the size-weighted average of the preceding rows' means."""
        return F.try_divide(
            F.sum(self._size * F.col(mean_col)).over(self.rows), self.count()
        )

    def centred_sum(self, sum_col: str, first_mean: str, second_mean: str) -> Column:
        """Return the pooled centred sum of products (of squares if the mean columns are the same).

        Each preceding row contributes its ``sum_col`` plus a correction for the difference between
        its means and the pooled means of the rows before it.
        """
        delta1, delta2 = (
            F.col(mean) - self.mean(mean) for mean in (first_mean, second_mean)
        )
        weight = self._size * F.try_divide(self.count(), self._size + self.count())
        return F.sum(F.col(sum_col) + or_zero(weight * delta1 * delta2)).over(self.rows)


def moments_before_segment(
    summaries: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Pool the moments of all earlier segments per key and ``segment``, keeping ``extra_cols``."""
    preceding = PrecedingMoments(
        "n_returns", Window.partitionBy(*keys).orderBy("segment", "n_shared")
    )
    pooled = {
        "n_returns": preceding.count(),
        "products": preceding.centred_sum("products", "mean1", "mean2"),
        "hit_zero": F.bool_or("hit_zero").over(preceding.rows),
    }
    for side in SIDES:
        mean, squares = f"mean{side}", f"squares{side}"
        pooled |= {
            mean: preceding.mean(mean),
            squares: preceding.centred_sum(squares, mean, mean),
        }
        for name, agg_fn in ((f"least{side}", F.min), (f"greatest{side}", F.max)):
            pooled[name] = agg_fn(name).over(preceding.rows)
    # The boundary row sorts first within its segment, so only earlier segments precede it.
    moments_df = _with_boundary_moments(summaries, keys, *extra_cols)
    return moments_df.withColumns(pooled).where("n_shared = 0").drop("n_shared")


def describe_pairs(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each pair's means, population variances, covariance and hedge ratio.

    Pairs with no returns or with an undefined return are excluded. The hedge ratio is the
    regression slope of the first side's returns on the second's.
    """
    return moments_df.where("n_returns > 0 AND NOT hit_zero").selectExpr(
        *keys,
        "n_returns",
        "mean1",
        "mean2",
        "squares1 / n_returns AS variance1",
        "squares2 / n_returns AS variance2",
        "products / n_returns AS covariance",
        "IF(least2 < greatest2, try_divide(products, squares2), NULL) AS hedge_ratio",
    )
