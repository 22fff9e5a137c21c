"""Approximate nearest neighbour search by cosine, using random projections (Sun et al., 2014).

Unit vectors are projected onto Gaussian directions, so the ratio of projected to true squared
distance follows a chi-square distribution. A query verifies candidates in order of projected
distance and stops early once any vector as close as its k-th best has very likely been seen.

The top levels of the kd-tree are fitted on a sample and partition the rows into cells; each task
builds the subtree for its cell. A query searches its home cell first, then only the cells within
the resulting search radius. On unclustered data, most cells fall within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.columns import explode_range
from ticklab.functions.hashing import hash_bucket
from ticklab.llm import ragged
from ticklab.llm.frames import (
    bounded_sample,
    apply_sliced_udf,
    materialize,
    broadcast_model,
)
from ticklab.llm.kd_tree import KdTree, PointIndex
from ticklab.operators.skew import task_count
from ticklab.storage.scratch import Staged

_FOUND = "query bigint, query_id bigint, vec_id bigint, score double"
_GRID = ("cell", "part", "block")
# Tolerance for rounding error in the distances of vectors with equal cosine similarity.
_ROUNDING = 1e-12
_SAMPLED_PER_CELL = 8


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the quantile of the chi-square distribution with ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(int(value) + 50))
        log_terms = (
            s * math.log(value / 2) - value / 2 - math.lgamma(s + 1) for s in shapes
        )
        return sum(map(math.exp, log_terms))

    if probability >= 1:
        return math.inf
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class SearchConfig:
    """Each true top-``k`` neighbour is found with probability >= ``confidence``; 1 is exact search.

    A task processes about ``cell_rows`` vectors and ``block_queries`` queries. Cell boundaries are
    fitted on at most ``sample_rows`` vectors, but all vectors are indexed.
    """

    k: int = 5
    projections: int = 12
    confidence: float = 0.97
    seed: int = 0
    cell_rows: int = 16_384
    block_queries: int = 256
    sample_rows: int = 65_536


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow while preserving cosines."""
    values = ragged.from_lists(vectors)[0].reshape(len(vectors), -1).astype(float)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


class _Searcher:
    """Random projections and the early-termination criterion, shared by all tasks."""

    def __init__(self, search: SearchConfig, dimension: int) -> None:
        self.k = search.k
        rng = np.random.default_rng(search.seed)
        self._directions = rng.standard_normal((dimension, search.projections))
        self._quantile = chi_square_quantile(search.confidence, search.projections)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors @ self._directions / np.linalg.norm(vectors, axis=1, keepdims=True)
        )

    def radius(self, cosine: float) -> float:
        """Return the squared search radius in projected space, given the k-th best cosine."""
        return self._quantile * (2 - 2 * cosine + _ROUNDING)

    def search(self, queries: pa.Table, rows: pa.Table) -> pa.Table:
        """Return each query's top-k rows with a cosine of at least its lower bound, ``floor``."""
        pairs = [np.zeros((0, 2), int)]
        scores = [np.zeros(0)]
        if len(queries) and len(rows):
            rows = rows.sort_by("vec_id")
            for i, (top_k, cosines) in enumerate(self._each_best(queries, rows)):
                pairs.append(np.column_stack([np.full(len(top_k), i), top_k]))
                scores.append(cosines)
        query_idx, row_idx = np.concatenate(pairs).T
        ids = (
            queries["row"].take(query_idx),
            queries["vec_id"].take(query_idx),
            rows["vec_id"].take(row_idx),
        )
        return pa.table(
            [*ids, np.concatenate(scores)], ["query", "query_id", "vec_id", "score"]
        )

    def _each_best(
        self, queries: pa.Table, rows: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        query_vectors, vectors = (
            _to_scaled_matrix(table["embedding"].combine_chunks())
            for table in (queries, rows)
        )
        index = PointIndex(self.project(vectors))
        norms = np.linalg.norm(vectors, axis=1)
        row_ids = rows["row"].to_numpy()
        metadata = queries["row"].to_pylist(), queries["floor"].to_pylist()
        for vector, point, query_row_id, min_score in zip(
            query_vectors, self.project(query_vectors), *metadata
        ):
            top_k = np.zeros(0, int)
            cosines = np.zeros(0)
            query_norm = np.linalg.norm(vector)
            for batch, frontier in index.nearest_first(point, self.radius(min_score)):
                dot_products = np.einsum("ij,j", vectors.take(batch, 0), vector)
                scores = dot_products / (norms[batch] * query_norm)
                if (
                    mask := (scores >= min_score) & (row_ids[batch] != query_row_id)
                ).any():
                    top_k = np.append(top_k, batch[mask])
                    cosines = np.append(cosines, scores[mask])
                    order = np.lexsort((top_k, -cosines))[: self.k]
                    top_k, cosines = top_k[order], cosines[order]
                    min_score = cosines[-1] if len(top_k) == self.k else min_score
                if frontier > self.radius(min_score):
                    break
            yield top_k, cosines


def _stage_valid_embeddings(embeddings: DataFrame) -> tuple[Staged, int]:
    """Materialize valid rows with a unique ``row`` id; also return the most common dimension."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    staged = materialize(valid_df.withColumn("row", F.monotonically_increasing_id()))
    return staged, staged.frame.agg(F.mode(F.size("embedding"), True)).first()[0]


def _build_partition_tree(
    index: Staged, searcher: _Searcher, search: SearchConfig
) -> KdTree:
    def project(vectors: pa.ListArray) -> pa.ListArray:
        points = searcher.project(_to_scaled_matrix(vectors))
        return ragged.to_lists(
            points.ravel(), np.arange(len(points) + 1) * search.projections
        )

    sample = bounded_sample(index, search.sample_rows, "vec_id")
    projected = sample.select(
        apply_sliced_udf(project, "array<double>", F.col("embedding"))
    ).toArrow()
    points = ragged.from_lists(projected[0].combine_chunks())[0].reshape(
        -1, search.projections
    )
    return KdTree(
        points, min(index.rows / search.cell_rows, len(points) / _SAMPLED_PER_CELL)
    )


def _visit(
    visits: DataFrame, index: DataFrame, searcher: _Searcher, search: SearchConfig
) -> DataFrame:
    """Search each ``cell`` for its queries, cogrouping every row bucket with every query bucket."""
    visits = materialize(visits).frame

    def count_buckets(rows: DataFrame, bucket_size: int, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / bucket_size).cast("int").alias(name)
        )

    blocks = count_buckets(visits, search.block_queries, "blocks")
    grid = materialize(
        count_buckets(index, search.cell_rows, "parts").join(blocks, "cell"),
        tasks=F.sum(F.col("parts").cast("bigint") * F.col("blocks")),
    )
    # The grid is safe to broadcast because the sample size bounds the number of cells.
    queries, rows = (df.join(F.broadcast(grid.frame), "cell") for df in (visits, index))
    parts, blocks = F.col("parts"), F.col("blocks")
    queries = queries.withColumns(
        {"part": explode_range(parts), "block": hash_bucket(blocks, "row")}
    )
    rows = rows.withColumns(
        {"part": hash_bucket(parts, "vec_id"), "block": explode_range(blocks)}
    )
    num_partitions = max(
        1, min(grid.facts["tasks"] or 0, 4 * task_count(index.sparkSession))
    )
    queries, rows = (
        df.drop("parts", "blocks").repartition(num_partitions, *_GRID).groupBy(*_GRID)
        for df in (queries, rows)
    )
    return queries.cogroup(rows).applyInArrow(
        lambda q, r: searcher.search(q, r), _FOUND
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the k nearest other rows for each row whose ``vec_id`` satisfies ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity
    of the two ``embedding`` arrays. Ties go to the smaller id, and a query with fewer than k
    candidates returns all of them. Duplicate rows are separate queries and candidates, and can
    match each other.

    A row is excluded if its id is null, or its vector is null, all zeros, has a null or non-finite
    component, or does not have the most common dimension. Other columns are ignored. The result is
    empty if no valid rows remain.
    """
    valid, dimension = _stage_valid_embeddings(embeddings)
    output_columns = "query_id", "rank", "vec_id", "score"
    if not valid.rows:
        return _select_top_k(
            embeddings.sparkSession.createDataFrame([], _FOUND), 1
        ).select(*output_columns)
    rows = valid.frame.where(F.size("embedding") == dimension)
    searcher = _Searcher(search, dimension)
    # Identical vectors tie, so only the first k are needed, plus one in case the query is among them.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id", "row")
    )
    capped_df = rows.withColumn("turn", duplicate_rank).where(
        F.col("turn") <= search.k + 1
    )
    candidates = materialize(capped_df.drop("turn"))
    tree = broadcast_model(
        embeddings.sparkSession, _build_partition_tree(candidates, searcher, search)
    )

    def find_home_cell(vectors: pa.ListArray) -> pa.Array:
        return pa.array(
            tree.value.leaf_of(searcher.project(_to_scaled_matrix(vectors)))
        )

    def find_cells_in_radius(
        vectors: pa.ListArray, min_scores: pa.Array
    ) -> pa.ListArray:
        points = searcher.project(_to_scaled_matrix(vectors))
        radii = searcher.radius(min_scores.to_numpy())
        return pa.array(
            [tree.value.leaves_within(*query)[0] for query in zip(points, radii)]
        )

    def assign_cells(df: DataFrame) -> DataFrame:
        cell = apply_sliced_udf(find_home_cell, "bigint", df.embedding)
        return materialize(df.withColumn("cell", cell)).frame

    index = assign_cells(candidates.frame)
    queries = assign_cells(rows.where(is_query))
    for table in (valid, candidates):
        table.discard()
    unbounded = F.lit(-math.inf)
    home_matches = _visit(
        queries.withColumn("floor", unbounded), index, searcher, search
    )
    home_matches = materialize(_select_top_k(home_matches, search.k)).frame

    min_scores = home_matches.where(F.col("rank") == search.k).selectExpr(
        "query AS row", "score AS floor"
    )
    probe_cells = apply_sliced_udf(
        find_cells_in_radius, "array<bigint>", F.col("embedding"), F.col("floor")
    )
    probes = (
        queries.join(min_scores, "row", "left")
        .withColumns({"floor": F.coalesce("floor", unbounded), "home": F.col("cell")})
        .withColumn("cell", probe_cells)
        .withColumn("cell", F.explode(F.array_remove("cell", F.col("home"))))
    )
    probe_matches = _visit(probes, index, searcher, search)
    return _select_top_k(
        home_matches.drop("rank").unionByName(probe_matches), search.k
    ).select(*output_columns)


def measure_recall(
    embeddings: DataFrame, is_query: Column, search: SearchConfig = SearchConfig()
) -> float:
    """Return recall relative to an exact search, or 1 if the queries have no neighbours.

    The exact search scores every row, so keep the number of queries small.
    """
    approximate, exact = (
        nearest_neighbours(embeddings, is_query, config).select("query_id", "vec_id")
        for config in (search, replace(search, confidence=1.0))
    )
    expected = materialize(exact)
    return (
        expected.frame.intersectAll(approximate).count() / expected.rows
        if expected.rows
        else 1.0
    )
