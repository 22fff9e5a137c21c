"""Returns and risk of weighted baskets of symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import floor_div, is_finite, or_zero
from ticklab.matrix.product import join_terms
from ticklab.operators.covariance import ReturnGrid, moments_over_grid
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Sized, ensure_sized, stage

_STRIP_INTERVALS = 32


def deduplicate_holdings(weights: DataFrame) -> DataFrame:
    """Deduplicate holdings by basket and symbol, keeping the largest finite ``weight``."""
    valid = weights.where(F.isnotnull("symbol") & is_finite("weight"))
    return valid.groupBy("basket_id", "symbol").agg(F.max("weight").alias("weight"))


def basket_returns(holdings: DataFrame, returns: DataFrame | Sized) -> DataFrame:
    """Sum the weighted returns for each basket and ``bucket`` in which a holding has a return."""
    terms = join_terms(
        holdings.selectExpr("basket_id AS i", "symbol AS k", "weight"),
        ensure_sized(returns).select("symbol AS k", "bucket AS j", "r"),
    )
    return (
        terms.groupBy("i", "j")
        .agg(
            F.expr("sum(weight * r) AS basket_return"), F.count("*").alias("n_holdings")
        )
        .withColumnsRenamed({"i": "basket_id", "j": "bucket"})
    )


def _nonzero_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each basket's nonzero returns ``r``, without their intervals.

    Returns are dense, so each block of intervals is pivoted into one wide row before the join.
    """
    slots = range(_STRIP_INTERVALS)
    pivoted_returns = (
        returns.withColumn("slot", F.pmod("bucket", _STRIP_INTERVALS))
        .groupBy(
            F.col("symbol").alias("k"), floor_div("bucket", _STRIP_INTERVALS).alias("j")
        )
        .pivot("slot", list(slots))
        .sum("r")
    )
    weighted_sums = F.array(
        *(F.sum(F.col("weight") * F.col(str(slot))) for slot in slots)
    )
    weights = holdings.selectExpr("basket_id AS i", "symbol AS k", "weight")
    return (
        join_terms(weights, stage(pivoted_returns))
        .groupBy("i", "j")
        .agg(weighted_sums.alias("sums"))
        .selectExpr("i AS basket_id", "explode(sums) AS r")
        .where("r <> 0")
    )


def basket_risk(holdings: DataFrame, grid: ReturnGrid) -> DataFrame:
    """Compute basket ``volatility``: the population standard deviation of returns over the grid.

    This is equivalent to using the quadratic form of the weights in the covariance matrix. Using
    basket returns avoids a self-join of the holdings and stays exact for a fully hedged basket.
    """
    basket_moments = (
        _nonzero_returns(holdings, grid.returns.frame)
        .groupBy("basket_id")
        .agg(*moments_over_grid("r", grid.n_intervals))
    )
    priced_symbols = grid.symbols.select("symbol", "true AS priced")
    counts = (
        balanced_join(holdings, priced_symbols, ["symbol"], "left")
        .groupBy("basket_id")
        .agg(F.count("*").alias("n_holdings"), F.count("priced").alias("n_priced"))
    )
    return counts.join(basket_moments, "basket_id", "left").select(
        *counts.columns, or_zero("deviation").alias("volatility")
    )
