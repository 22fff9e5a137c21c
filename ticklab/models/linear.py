"""Least-squares models per symbol, solved from moments that Spark aggregates."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticklab.functions.numeric import has_multiple_values
from ticklab.operators.series import with_lookback
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import stage

# Two predictors are treated as collinear if at most this fraction of their variance is independent.
_COLLINEARITY_TOLERANCE = 1e-12


def _slope(y: str, x: str) -> Column:
    return F.when(has_multiple_values(x), F.try_divide(F.covar_pop(y, x), F.var_pop(x)))


def market_betas(
    returns: DataFrame, min_symbols: int = 3, min_returns: int = 20
) -> DataFrame:
    """Compute each symbol's ``alpha``, ``beta`` and ``r_squared`` against the median market return.

    Intervals with fewer than ``min_symbols`` returns are excluded. Assumes at most one return per
    symbol and interval.
    """
    staged = stage(returns)
    market = (
        staged.frame.groupBy("bucket")
        .agg(F.median("r").alias("market"), F.count("*").alias("n_symbols"))
        .where(F.col("n_symbols") >= min_symbols)
    )
    beta = _slope("r", "market")
    return (
        balanced_join(staged.frame, staged.narrowed(market), ["bucket"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            (F.avg("r") - beta * F.avg("market")).alias("alpha"),
            beta.alias("beta"),
            (beta * _slope("market", "r")).alias("r_squared"),
        )
        .where(F.col("n_returns") >= min_returns)
    )


def _with_two_lags(returns: DataFrame, series: WindowSpec) -> DataFrame:
    return returns.withColumns(
        {f"x{lag}": F.lag("r", lag).over(series) for lag in (1, 2)}
    )


def fit_autoregressions(returns: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit an AR(2) model to each symbol's returns and compute its one-step-ahead ``forecast``.

    The fit is null if either predictor is constant or the two are collinear.
    """
    s11 = F.var_pop("x1")
    s22 = F.var_pop("x2")
    s12 = F.covar_pop("x1", "x2")
    s1r = F.covar_pop("x1", "r")
    s2r = F.covar_pop("x2", "r")
    determinant = s11 * s22 - s12 * s12
    is_full_rank = (
        has_multiple_values("x1")
        & has_multiple_values("x2")
        & (determinant > _COLLINEARITY_TOLERANCE * s11 * s22)
    )
    coef1 = F.when(is_full_rank, F.try_divide(s22 * s1r - s12 * s2r, determinant))
    coef2 = F.when(is_full_rank, F.try_divide(s11 * s2r - s12 * s1r, determinant))
    intercept = F.avg("r") - coef1 * F.avg("x1") - coef2 * F.avg("x2")
    forecast = (
        intercept + coef1 * F.max_by("r", "bucket") + coef2 * F.max_by("x1", "bucket")
    )
    return (
        with_lookback(stage(returns).frame, ["symbol"], 2, _with_two_lags)
        .where("x2 IS NOT NULL")
        .groupBy("symbol")
        .agg(F.count("*"), intercept, coef1, coef2, forecast)
        .toDF("symbol", "n_examples", "intercept", "coef1", "coef2", "forecast")
        .where(F.col("n_examples") >= min_examples)
    )
