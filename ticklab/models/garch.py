"""GARCH(1,1) with variance targeting, fitted per symbol by grid search.

With ``s`` the mean squared return, a return's conditional variance is ``s + alpha * excess``, where
``excess`` sums the earlier ``r * r - s`` with weights that decay by ``beta``. That is a linear
recurrence, so the segments of a long series are seeded exactly and scored in parallel.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.operators.series import (
    SEGMENT_SPAN,
    pack_segments,
    with_segment,
    with_recurrence_seeds,
)

# Steps of 0.05, with extra grid points in the range typical of market data.
_COARSE_GRID = tuple(step / 20 for step in range(20))
ALPHAS = (*_COARSE_GRID, 0.01, 0.025, 0.075)
BETAS = (*_COARSE_GRID, 0.875, 0.925, 0.97, 0.985)

MAX_PERSISTENCE = 0.999


def _decayed_sums(
    seeds: np.ndarray, values: np.ndarray, decays: np.ndarray
) -> np.ndarray:
    """Return all states of ``state = decay * state + value``, seeds first, one column per decay.

    Uses a prefix scan: each pass doubles every row's lookback, so it takes O(log n) passes.
    """
    states = np.vstack(
        [seeds, np.broadcast_to(values[:, None], (len(values), len(decays)))]
    )
    for level in range(len(values).bit_length()):
        offset = 1 << level
        states[offset:] += decays**offset * states[:-offset]
    return states


def _score_segments(
    batches: Iterator[pd.DataFrame], alphas: np.ndarray, betas: np.ndarray
) -> Iterator[pd.DataFrame]:
    feasible = alphas[:, None] + betas[None, :] <= MAX_PERSISTENCE
    alpha_idx, beta_idx = np.nonzero(feasible)
    for batch in batches:
        for segment in batch.itertuples():
            squared_returns = segment.values
            target_variance = segment.sum_values / segment.n_values
            seeds = segment.seeds - target_variance * (
                1 - betas**segment.n_before
            ) / (1 - betas)
            excess = _decayed_sums(seeds, squared_returns - target_variance, betas)
            losses = []
            for alpha, beta_mask in zip(alphas, feasible):
                variance = target_variance + alpha * excess[:-1, beta_mask]
                losses.append(
                    (np.log(variance) + squared_returns[:, None] / variance).sum(axis=0)
                )
            yield pd.DataFrame(
                {
                    "symbol": segment.symbol,
                    "segment": segment.segment,
                    "n_returns": segment.n_values,
                    "alpha": alphas[alpha_idx],
                    "beta": betas[beta_idx],
                    "loss": np.concatenate(losses) / segment.n_values,
                    "variance": target_variance
                    + alphas[alpha_idx] * excess[-1, beta_idx],
                }
            )


def fit_garch(
    returns: DataFrame,
    min_returns: int = 100,
    alphas: Sequence[float] = ALPHAS,
    betas: Sequence[float] = BETAS,
    span: int = SEGMENT_SPAN,
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per symbol by minimising Gaussian ``loss``; add ``next_variance``.

    Symbols with fewer than ``min_returns`` returns, or only zero returns, are excluded.
    """
    segments = pack_segments(with_segment(returns, span), ["symbol"], F.expr("r * r"))
    scores = (
        with_recurrence_seeds(segments, ["symbol"], betas)
        .where((F.col("n_values") >= min_returns) & (F.col("sum_values") > 0))
        .mapInPandas(
            partial(_score_segments, alphas=np.array(alphas), betas=np.array(betas)),
            "symbol string, segment bigint, n_returns bigint, alpha double, beta double,"
            " loss double, variance double",
        )
    )
    return (
        scores.groupBy("symbol", "n_returns", "alpha", "beta")
        .agg(
            F.sum("loss").alias("loss"),
            F.max_by("variance", "segment").alias("next_variance"),
        )
        .groupBy("symbol", "n_returns")
        .agg(F.min(F.struct("loss", "alpha", "beta", "next_variance")).alias("best"))
        .select(
            "symbol",
            "n_returns",
            "best.alpha",
            "best.beta",
            "best.loss",
            "best.next_variance",
        )
    )
