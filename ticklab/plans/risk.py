"""Risk queries on the market return matrix: covariances, principal components and baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import HOUR_MS, MINUTE_MS, interval_start
from ticklab.operators import baskets, covariance, screening
from ticklab.operators.covariance import ReturnGrid
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import load_session_returns
from ticklab.sources.tables import load


def _build_five_minute_grid(spark: SparkSession, data_dir: str) -> ReturnGrid:
    return ReturnGrid.of(load_session_returns(spark, data_dir, 5 * MINUTE_MS))


def return_covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper triangle of the covariance matrix of five-minute returns."""
    grid = _build_five_minute_grid(spark, data_dir)
    n_intervals = F.lit(grid.n_intervals).cast("bigint").alias("n_intervals")
    return covariance.covariances(grid).select(
        "sec1", "sec2", "covariance", n_intervals
    )


RETURN_COVARIANCE_MATRIX_SQL = f"""
WITH series AS {sql.grid_returns(300000)}
SELECT a.symbol AS sec1, b.symbol AS sec2, covar_pop(a.r, b.r) AS covariance,
       count(*) AS n_intervals
FROM series a JOIN series b USING (start) WHERE a.symbol <= b.symbol GROUP BY ALL
"""


def return_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the five-minute return correlation matrix."""
    return covariance.principal_components(_build_five_minute_grid(spark, data_dir), 3)


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use hashing to find pairs with hourly return correlation >= 0.7; a few may be missed."""
    grid = ReturnGrid.of(load_session_returns(spark, data_dir, HOUR_MS))
    return screening.screen_correlated(grid, 0.7).toDF(
        "sec1", "sec2", "est_correlation"
    )


_HOLDINGS = """(SELECT basket_id, symbol, max(weight) AS weight FROM basket_weights
    WHERE symbol IS NOT NULL AND isfinite(weight) GROUP BY ALL)"""


def basket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly basket returns by multiplying the weight matrix by the return matrix."""
    holdings = baskets.deduplicate_holdings(load(spark, data_dir, "basket_weights"))
    returns = baskets.basket_returns(
        holdings, load_session_returns(spark, data_dir, HOUR_MS)
    )
    start = interval_start(HOUR_MS).alias("start")
    return returns.select("basket_id", start, "basket_return", "n_holdings")


BASKET_RETURNS_SQL = f"""
SELECT basket_id, start, sum(weight * r) AS basket_return, count(*) AS n_holdings
FROM {_HOLDINGS} JOIN {sql.returns(3600000)} USING (symbol) GROUP BY ALL
"""


def basket_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of each basket's five-minute returns."""
    holdings = baskets.deduplicate_holdings(load(spark, data_dir, "basket_weights"))
    return baskets.basket_risk(holdings, _build_five_minute_grid(spark, data_dir))


BASKET_RISK_SQL = f"""
WITH series AS {sql.grid_returns(300000)},
risks AS (
    SELECT basket_id, max(n) AS n_priced, stddev_pop(total) AS volatility
    FROM (SELECT basket_id, start, sum(weight * r) AS total, count(*) AS n
          FROM {_HOLDINGS} JOIN series USING (symbol) GROUP BY ALL)
    GROUP BY basket_id)
SELECT basket_id, n_holdings, coalesce(n_priced, 0) AS n_priced,
       coalesce(volatility, 0) AS volatility
FROM (SELECT basket_id, count(*) AS n_holdings FROM {_HOLDINGS} GROUP BY basket_id)
LEFT JOIN risks USING (basket_id)
"""
