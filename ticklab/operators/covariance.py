"""Covariances and principal components of the market's interval-by-symbol return matrix.

The *grid* is every interval in which any symbol has a return; missing returns are treated as zero.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import has_multiple_values
from ticklab.matrix import spectral
from ticklab.operators import tiles
from ticklab.operators.moments import SIDES
from ticklab.operators.pairs import PAIR_KEY
from ticklab.operators.series import pack_segments, with_segment
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Sized, stage

_BLOCK_SIZE = 256
_SPAN = 1 << 13

# Sentinel index for the extra row of per-symbol means; it cannot collide with a real interval.
_MEANS_ROW = -(2**62)


def moments_over_grid(column: str, n_intervals: int) -> list[Column]:
    """Build the ``mean``, ``deviation`` and ``varies`` aggregates of a zero-padded series."""
    coverage = F.count("*") / max(n_intervals, 1)
    observed_mean = F.avg(column)
    variance = coverage * (
        F.var_pop(column) + (1 - coverage) * observed_mean * observed_mean
    )
    return [
        (coverage * observed_mean).alias("mean"),
        F.sqrt(variance).alias("deviation"),
        (has_multiple_values(column) | ((F.max(column) != 0) & (coverage < 1))).alias(
            "varies"
        ),
    ]


@dataclass(frozen=True)
class ReturnGrid:
    """Staged ``returns``, their grid size, and the ``symbols`` with their moments over the grid."""

    returns: Sized
    symbols: Sized
    n_intervals: int

    @classmethod
    def of(cls, returns: DataFrame) -> "ReturnGrid":
        """Build a grid from a DataFrame with columns ``symbol``, ``bucket`` and ``r``."""
        staged = stage(returns)
        n_intervals = staged.frame.select("bucket").distinct().count()
        symbols = staged.frame.groupBy("symbol").agg(
            *moments_over_grid("r", n_intervals)
        )
        return cls(staged, stage(symbols), n_intervals)

    def centred(self, products: DataFrame) -> DataFrame:
        """Convert each pair's summed ``product`` into its ``covariance`` and ``correlation``.

        Mean returns are tiny relative to their standard deviation, so centring afterwards loses no
        precision and keeps the matrix sparse. The correlation is null if either series is constant.
        """
        for side in SIDES:
            names = (f"{name}{side}" for name in ("sec", "mean", "deviation", "varies"))
            symbols = self.symbols.narrowed(self.symbols.frame.toDF(*names))
            products = balanced_join(products, symbols, [f"sec{side}"])
        covariance = F.col("product") / max(self.n_intervals, 1) - F.expr(
            "mean1 * mean2"
        )
        scale = F.expr("IF(varies1 AND varies2, deviation1 * deviation2, NULL)")
        correlation = F.try_divide(covariance, scale)
        return products.select(
            *PAIR_KEY, covariance.alias("covariance"), correlation.alias("correlation")
        )


def _product_kernel(tile: tiles.Tile) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    filled = np.where(np.isnan(tile.values), 0.0, tile.values)
    return np.arange(len(tile.first)), {
        "product": (filled @ filled.T)[tile.first, tile.second]
    }


def covariances(
    grid: ReturnGrid, span: int = _SPAN, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Compute ``covariance`` and ``correlation`` over the grid for all pairs ``sec1 <= sec2``."""
    symbols = grid.symbols.frame.select("symbol")
    segments = pack_segments(with_segment(grid.returns.frame, span), ["symbol"], "r")
    partial_products = tiles.map_tiles(
        tiles.as_one_group(
            tiles.with_placeholder_series(segments, symbols), grid.symbols.rows
        ),
        _product_kernel,
        "product double",
        block_size=block_size,
        diagonal=True,
    )
    return grid.centred(
        partial_products.groupBy(*PAIR_KEY).agg(F.sum("product").alias("product"))
    )


def principal_components(
    grid: ReturnGrid, n_components: int, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the leading eigenvectors of the correlation matrix of non-constant return series.

    The matrix is never materialised. The scaled returns and their transpose are applied in turn.
    An extra row of means, negated in the transpose, centres the returns while keeping them sparse.
    """
    symbols = stage(grid.symbols.frame.where("varies"))
    scaled_return = F.expr("r / deviation") / max(grid.n_intervals, 1) ** 0.5
    varying_returns = balanced_join(grid.returns.frame, symbols, ["symbol"])
    returns = varying_returns.select("bucket", "symbol", scaled_return)
    means = symbols.frame.select(
        F.lit(_MEANS_ROW), "symbol", F.expr("mean / deviation")
    )
    matrix = stage(returns.union(means).toDF("i", "j", "v"))
    signed_transpose = matrix.select(
        "j AS i", "i AS j", f"IF(i = {_MEANS_ROW}, -v, v) AS v"
    )
    with spectral.product_map(matrix, signed_transpose) as linear_operator:
        indices = symbols.frame.selectExpr("symbol AS i")
        nonzero_eigenpairs = spectral.leading_eigenpairs(
            linear_operator, indices, n_components, tolerance, spare=21
        )
    eigenpairs = spectral.pad_with_zero_eigenpairs(
        nonzero_eigenpairs, min(n_components, symbols.rows)
    )
    return eigenpairs.to_frame("symbol", "eigenvalue")
