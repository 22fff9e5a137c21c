"""Test projection-based approximate nearest-neighbour search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import approx_rows, frame, rows
from ticklab.llm import neighbours
from ticklab.llm.kd_tree import PointIndex
from ticklab.llm.neighbours import SearchConfig, chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def check_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, query_stride: int, k: int = 5
) -> float:
    """Validate the ranks and scores in ``results`` and return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(vectors), query_stride)
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    hits = 0
    for query_id, _, vec_id, score in results:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(
            similarities[vec_id], abs=1e-12
        )
        hits += similarities[vec_id] >= np.sort(np.delete(similarities, query_id))[-k]
    return hits / len(results)


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(0.95, dof) for dof in (1, 6, 12)]
    assert actual == pytest.approx([3.8415, 12.5916, 21.0261], abs=1e-4)


@pytest.mark.parametrize("radius", [0.0, 6.0, np.inf])
def test_kd_tree_yields_points_in_distance_order(radius):
    points = np.random.default_rng(0).normal(size=(3000, 4))
    points[:1000] = points[0]
    for query in (points[0], points[-1] + 0.1):
        sq_distances = ((points - query) ** 2).sum(axis=1)
        seen = []
        for batch, lower_bound in PointIndex(points).nearest_first(query, radius):
            seen.extend(batch)
            assert (
                np.delete(sq_distances, seen).min(initial=np.inf) >= lower_bound - 1e-9
            )
        assert len(set(seen)) == len(seen)
        assert sq_distances[seen] == pytest.approx(
            np.sort(sq_distances[sq_distances <= radius])
        )


def test_recall_on_unclustered_random_vectors(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(3000, 48)) * np.arange(1, 3001)[:, None]
    )
    vectors_df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    config = SearchConfig(cell_rows=300, block_queries=40, sample_rows=32)
    results = rows(nearest_neighbours(vectors_df, F.col("vec_id") % 30 == 0, config))
    assert check_and_compute_recall(results, vectors, 30) >= 0.93


def test_measure_recall_matches_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 48))
    vectors_df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    config = SearchConfig(confidence=0.3)
    is_query = F.col("vec_id") % 30 == 0
    expected = check_and_compute_recall(
        rows(nearest_neighbours(vectors_df, is_query, config)), vectors, 30
    )
    assert neighbours.measure_recall(vectors_df, is_query, config) == expected < 0.9


def test_queries_on_clustered_data_probe_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_visit = neighbours._visit
    probe_counts = []
    centroids = rng.normal(size=(41, 32))
    vectors = centroids[np.arange(4000) % 41] + rng.normal(0, 0.03, (4000, 32))

    def visit_spy(queries_df, *args):
        probe_counts.append(queries_df.count())
        return original_visit(queries_df, *args)

    monkeypatch.setattr(neighbours, "_visit", visit_spy)
    vectors_df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    results = rows(
        nearest_neighbours(
            vectors_df, F.col("vec_id") % 50 == 0, SearchConfig(cell_rows=125)
        )
    )
    assert check_and_compute_recall(results, vectors, 50) >= 0.93
    assert sum(probe_counts) < 0.15 * 80 * 32


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    vectors_df = frame(
        spark, [(n, [1.0, 2.0] if n else [2.0, 4.0]) for n in range(500)], SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df, F.col("vec_id").isin(1, 400), SearchConfig(k=3)
    )
    assert [vec_id for _, _, vec_id, _ in rows(result_df)] == [0, 2, 3, 0, 1, 2]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    records = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
    ]
    vectors_df = frame(
        spark, [*records, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("row", "cell", "score", "rank"), F.lit("mine"))
    )
    results = rows(nearest_neighbours(vectors_df, ~F.col("vec_id").isin(1, 2)))
    assert results == approx_rows([(0, 1, 2, 0.0), (0, 2, 2, 0.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("records", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_rows_candidates_or_queries(spark, records):
    result_df = nearest_neighbours(frame(spark, records, SCHEMA), F.col("vec_id") == 0)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and not result_df.collect()
    )
