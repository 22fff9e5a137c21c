"""Queries that fit models to market-wide data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticklab.functions.clock import MINUTE_MS
from ticklab.models import activity, anomalies, direction, garch, linear
from ticklab.operators.candles import candles
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import (
    load_valid_trades,
    load_session_returns,
    load_session_trades,
)
from ticklab.sources.tables import load


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's five-minute returns on the median market return to estimate beta."""
    return linear.market_betas(load_session_returns(spark, data_dir, 5 * MINUTE_MS))


MARKET_BETA_FIT_SQL = f"""
WITH known AS {sql.returns(300000)},
market AS (SELECT start, median(r) AS m FROM known GROUP BY start HAVING count(*) >= 3)
SELECT symbol, count(*) AS n_returns,
       CASE WHEN min(m) < max(m) THEN regr_intercept(r, m) END AS alpha,
       CASE WHEN min(m) < max(m) THEN regr_slope(r, m) END AS beta,
       CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) ** 2 END AS r_squared
FROM known JOIN market USING (start) GROUP BY symbol HAVING count(*) >= 20
"""


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) model to each symbol's one-minute returns and forecast the next return."""
    return linear.fit_autoregressions(load_session_returns(spark, data_dir, MINUTE_MS))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each symbol's five-minute returns and forecast the next-period variance."""
    return garch.fit_garch(load_session_returns(spark, data_dir, 5 * MINUTE_MS))


def next_candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next five-minute candle closes higher, from 2011-01-19 on."""
    examples = direction.build_labelled_examples(
        load_session_trades(spark, data_dir), 5 * MINUTE_MS
    )
    return direction.forecast_direction(examples, dt.date(2011, 1, 19)).scored


def activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into three clusters by their hourly trading profile during the session."""
    profiles = activity.hourly_profiles(load(spark, data_dir, "deals"))
    return activity.cluster_profiles(profiles, 3).drop("profile")


def candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect suspected bad ticks and sector outliers in five-minute candles across all hours."""
    bars = candles(load_valid_trades(spark, data_dir), [5 * MINUTE_MS])
    return anomalies.detect_candle_anomalies(bars, load(spark, data_dir, "securities"))
