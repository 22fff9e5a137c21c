"""Multi-start k-means, with every start initialised and evaluated on the full dataset.

MLlib's k-means uses a single start, which may converge to a poor local optimum. Here each pass over
the points updates all starts at once, and only their centres are collected to the client.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_uniform
from ticklab.matrix.arrays import (
    PARTIAL_SUM_SCHEMA,
    to_partial_sum,
    matrix_to_arrow,
    arrow_to_matrix,
    collect_sum,
)
from ticklab.storage.scratch import stage

_N_STARTS = 48
_MAX_STEPS = 1000
# Once no start reduces its error by this fraction in an iteration, only the best one continues.
_MIN_IMPROVEMENT = 0.01


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _sample_candidates(
    batches: Iterator[pa.RecordBatch], starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = arrow_to_matrix(batch["point"], starts.shape[2])
        priorities = (
            batch["count"].to_numpy() / arrow_to_matrix(batch["waits"], len(starts)).T
        )
        if starts.shape[1]:
            priorities *= [
                _squared_distances(points, centres).min(axis=1) for centres in starts
            ]
        candidates = matrix_to_arrow(points[priorities.argmax(axis=1)])
        columns = {
            "start": np.arange(len(starts)),
            "odds": priorities.max(axis=1),
            "point": candidates,
        }
        yield pa.record_batch(columns)


def _sample_next_centres(points: DataFrame, starts: np.ndarray) -> np.ndarray:
    """Sample the next centre for each start using k-means++ (Arthur and Vassilvitskii, 2007).

    Points are weighted by squared distance to their nearest centre. Taking the largest ratio of
    weight to an exponential draw selects each point with probability proportional to its weight.
    """
    step = F.lit(starts.shape[1])
    start_ids = F.sequence(F.lit(1), F.lit(len(starts)))
    exponential_draws = F.transform(
        start_ids, lambda start_id: -F.ln(hash_uniform("point", start_id, step))
    )
    candidates = points.withColumn("waits", exponential_draws).mapInArrow(
        partial(_sample_candidates, starts=starts),
        "start bigint, odds double, point array<double>",
    )
    selected = candidates.groupBy("start").agg(F.max_by("point", "odds")).collect()
    return np.array([point for _, point in sorted(selected)])[:, None]


def _cluster_sums(
    batches: Iterator[pa.RecordBatch], starts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_starts, n_clusters, n_features = starts.shape
    sums = np.zeros((n_starts, n_clusters, n_features + 2))
    for batch in batches:
        points = arrow_to_matrix(batch["point"], n_features)
        weights = batch["count"].to_numpy()
        for centres, start_sums in zip(starts, sums):
            distances = _squared_distances(points, centres)
            membership = (
                distances.argmin(axis=1) == np.arange(n_clusters)[:, None]
            ) * weights
            errors = distances.min(axis=1)
            start_sums += membership @ np.column_stack(
                [points, np.ones(len(points)), errors]
            )
    yield to_partial_sum(sums)


def _lloyd_step(points: DataFrame, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each start's updated centres and its sum of squared errors before the update."""
    partial_sums = points.mapInArrow(
        partial(_cluster_sums, starts=starts), PARTIAL_SUM_SCHEMA
    )
    sums, counts, errors = np.split(
        collect_sum(partial_sums).reshape(*starts.shape[:2], -1), [-2, -1], axis=2
    )
    new_centres = sums / np.maximum(counts, 1)
    if not counts.all():
        new_centres = np.where(
            counts > 0, new_centres, _sample_next_centres(points, starts)
        )
    return new_centres, errors.sum(axis=(1, 2))


def fit_centres(vectors: DataFrame, n_clusters: int) -> np.ndarray:
    """Fit ``n_clusters`` centres to an array column, or return its distinct points if fewer."""
    points = stage(
        vectors.toDF("point").groupBy("point").count(), width=F.max(F.size("point"))
    )
    if points.rows <= n_clusters:
        return np.array(sorted(row["point"] for row in points.frame.collect()))
    starts = np.zeros((_N_STARTS, 0, points.facts["width"]))
    for _ in range(n_clusters):
        starts = np.concatenate(
            [starts, _sample_next_centres(points.frame, starts)], axis=1
        )

    errors = np.inf
    for _ in range(_MAX_STEPS):
        (new_centres, errors), previous_errors = (
            _lloyd_step(points.frame, starts),
            errors,
        )
        if np.abs(new_centres - starts).max() < 1e-12:
            return starts[errors.argmin()]
        all_plateaued = (
            len(starts) > 1
            and (errors >= (1 - _MIN_IMPROVEMENT) * previous_errors).all()
        )
        starts = new_centres[[errors.argmin()]] if all_plateaued else new_centres
    raise ArithmeticError(f"the clusters did not settle in {_MAX_STEPS} steps")
