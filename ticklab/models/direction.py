"""Logistic regression predicting whether a symbol's next candle closes higher."""

import datetime as dt
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.clock import timestamp_ntz_literal
from ticklab.functions.numeric import clamp
from ticklab.operators.candles import candles, session_window
from ticklab.storage.scratch import stage

log = logging.getLogger(__name__)

_MIN_PROBABILITY = 1e-9
_TOLERANCE = 1e-6
_MAX_STEPS = 1000


@dataclass(frozen=True)
class DirectionForecast:
    """The fitted model, the ``scored`` holdout set and its mean log loss (``None`` if empty)."""

    intercept: float
    coefficients: dict[str, float]
    scored: DataFrame
    log_loss: float | None


def build_labelled_examples(trades: DataFrame, width_ms: int) -> DataFrame:
    """Label candles with ``went_up``, keeping those whose next close that day is different.

    The features are ``buy_share``, the fraction of the candle's trades that were buys, and
    ``close_position``, the relative position of the close within the high-low range.
    """
    buy_share = F.expr("count_if(direction = 'B') / count(1) AS buy_share")
    return (
        candles(trades, [width_ms], extra=[buy_share])
        .withColumn("next_close", F.lead("close").over(session_window()))
        .where("next_close <> close")
        .selectExpr(
            "symbol",
            "start",
            "next_close > close AS went_up",
            "buy_share",
            "coalesce(try_divide(close - low, high - low), 0.5D) AS close_position",
        )
    )


def forecast_direction(
    labelled: DataFrame,
    first_scored_day: dt.date,
    features: Sequence[str] = ("buy_share",),
) -> DirectionForecast:
    """Train on the examples before ``first_scored_day`` and predict ``p_up`` for the rest.

    Falls back to the smoothed base rate if the training set is empty or has only one class.
    """
    is_train = F.col("start") < timestamp_ntz_literal(first_scored_day)
    went_up = F.col("went_up")
    staged = stage(
        labelled,
        ups=F.count_if(is_train & went_up),
        downs=F.count_if(is_train & ~went_up),
    )
    n_up = staged.facts["ups"]
    n_down = staged.facts["downs"]
    if n_up and n_down:
        training = staged.frame.where(is_train).select(
            went_up.cast("double").alias("label"),
            array_to_vector(F.array(*features)).alias("features"),
        )
        model = LogisticRegression(maxIter=_MAX_STEPS, tol=_TOLERANCE).fit(training)
        if model.summary.totalIterations >= _MAX_STEPS:
            raise ArithmeticError(
                f"the logistic fit did not settle in {_MAX_STEPS} steps"
            )
        intercept = model.intercept
        weights = list(map(float, model.coefficients))
    else:
        intercept = math.log((n_up + 1) / (n_down + 1))
        weights = [0.0] * len(features)

    coefficients = dict(zip(features, weights))
    logit = sum(
        (F.col(name) * weight for name, weight in coefficients.items()),
        F.lit(intercept),
    )
    p_up = clamp(1 / (1 + F.exp(-logit)), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    scored = staged.frame.where(~is_train).select(
        "symbol", "start", "went_up", p_up.alias("p_up")
    )
    log_loss = scored.selectExpr("-avg(ln(IF(went_up, p_up, 1 - p_up)))").first()[0]
    log.info("log loss from %s on: %s", first_scored_day, log_loss)
    return DirectionForecast(intercept, coefficients, scored, log_loss)
