"""Test matrix queries with no SQL equivalent against dense NumPy references."""

import numpy as np
import pandas as pd
import pytest

from tests.support import approx_rows, rows, run_duckdb_sql
from ticklab.plans import matrices
from ticklab.plans import sql_parts as sql


def pivot(cells_pdf: pd.DataFrame, value_col: str = "v") -> pd.DataFrame:
    return cells_pdf.pivot(index="i", columns="j", values=value_col)


def load_dense_matrix(tables: str, tag: str) -> pd.DataFrame:
    """Load a matrix as a dense DataFrame labelled by its non-empty row and column indices."""
    return pivot(
        run_duckdb_sql(tables, f"SELECT * FROM {sql.matrix(tag)}").to_pandas()
    ).fillna(0)


def multiply_dense(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    return left @ right.reindex(left.columns, fill_value=0)


@pytest.fixture
def graph(tables):
    """Return G as a square adjacency matrix over the node IDs it contains, along with those IDs."""
    g = load_dense_matrix(tables, "G")
    node_ids = g.index.union(g.columns)
    return (
        g.reindex(index=node_ids, columns=node_ids, fill_value=0).to_numpy(),
        node_ids.to_numpy(),
    )


def test_power_iteration_runs_exactly_twenty_iterations(spark, tables, graph):
    g, node_ids = graph
    x = np.ones(len(g))
    for _ in range(20):
        growth = np.linalg.norm(g @ x)
        x = g @ x / growth
    result = matrices.matrix_power_iteration(spark, tables).toArrow().sort_by("i")
    np.testing.assert_array_equal(result["i"], node_ids)
    np.testing.assert_allclose(result["x"], x, rtol=1e-10, atol=1e-14)
    np.testing.assert_allclose(result["growth"], growth, rtol=1e-12)


def test_linear_solve_is_within_tolerance(spark, tables, graph):
    g, node_ids = graph
    row_sums = np.abs(g).sum(axis=1, keepdims=True)
    transition_matrix = np.abs(g) / np.where(row_sums > 0, row_sums, 1)
    expected = np.linalg.solve(
        np.eye(len(g)) - 0.5 * transition_matrix.T, np.ones(len(g))
    )
    result = matrices.sparse_linear_solve(spark, tables).toArrow().sort_by("i")
    np.testing.assert_array_equal(result["i"], node_ids)
    np.testing.assert_allclose(result["x"], expected, rtol=1e-4)


def test_reachability_matches_breadth_first_search(spark, tables, graph):
    g, node_ids = graph
    successors = [set(np.flatnonzero(row)) for row in g]
    expected = []
    for src, frontier in enumerate(successors):
        visited, hops = set(), 1
        while frontier:
            expected += [(node_ids[src], node_ids[dst], hops) for dst in frontier]
            visited |= frontier
            frontier, hops = (
                set().union(*(successors[dst] for dst in frontier)) - visited,
                hops + 1,
            )
    assert rows(matrices.matrix_reachability(spark, tables)) == sorted(expected)


def test_truncated_svd_finds_largest_singular_values(spark, tables):
    a = load_dense_matrix(tables, "A")
    gram = (a.T @ a).to_numpy()
    result = matrices.truncated_svd(spark, tables).toPandas()
    vectors = result.pivot(index="j", columns="component", values="loading")
    singular_values = result.groupby("component")["singular_value"].max().to_numpy()
    assert list(vectors.index) == list(a.columns) and list(vectors.columns) == [1, 2, 3]
    w = vectors.to_numpy()
    np.testing.assert_allclose(
        singular_values, np.sqrt(np.linalg.eigvalsh(gram)[:-4:-1]), rtol=1e-4
    )
    np.testing.assert_allclose(w.T @ w, np.eye(3), atol=1e-6)
    assert (
        np.linalg.norm(gram @ w - singular_values**2 * w, axis=0)
        <= 0.01 * singular_values**2
    ).all()


def test_product_size_estimates_are_within_ten_percent(spark, tables):
    a, b, g = ((load_dense_matrix(tables, tag) != 0).astype(float) for tag in "ABG")
    operands = {"a_b": (a, b), "at_a": (a.T, a), "a_at": (a, a.T), "g_g": (g, g)}
    result = rows(matrices.approx_product_size(spark, tables))
    assert [name for name, _, _ in result] == sorted(operands)
    for name, n_terms, est_cells in result:
        term_counts = multiply_dense(*operands[name]).to_numpy()
        assert n_terms == term_counts.sum()
        assert est_cells == pytest.approx(np.count_nonzero(term_counts), rel=0.1)


def test_approximate_product_is_within_error_bound(spark, tables):
    d = load_dense_matrix(tables, "D")
    e = load_dense_matrix(tables, "E")
    estimate = pivot(matrices.approx_matrix_product(spark, tables).toPandas(), "est_v")
    assert list(estimate.index) == list(d.index) and list(estimate.columns) == list(
        e.columns
    )
    error = np.linalg.norm(estimate - multiply_dense(d, e))
    assert error <= 0.05 * np.linalg.norm(d) * np.linalg.norm(e)


def test_similar_columns_finds_all_pairs_meeting_threshold(spark, tables):
    a = load_dense_matrix(tables, "A")
    unit_columns = a.to_numpy() / np.linalg.norm(a, axis=0)
    cosines = np.triu(unit_columns.T @ unit_columns, 1)
    expected = [
        (a.columns[i], a.columns[j], cosines[i, j])
        for i, j in np.argwhere(cosines >= 0.7)
    ]
    assert rows(matrices.approx_similar_columns(spark, tables)) == approx_rows(expected)


def test_least_squares_solves_the_normal_equations(spark, tables):
    target = run_duckdb_sql(
        tables,
        "SELECT i, max(v) AS v FROM matrix_cells WHERE tag = 'Y' AND isfinite(v) GROUP BY i",
    )
    x = load_dense_matrix(tables, "X").reindex(target["i"].to_numpy(), fill_value=0)
    y = target["v"].to_numpy()
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.linalg.solve(
        design.T @ design + np.diag([0] + [1] * x.shape[1]), design.T @ y
    )
    result = matrices.matrix_least_squares(spark, tables).toArrow().sort_by("j")
    np.testing.assert_allclose(result["coefficient"], weights[1:], atol=1e-8)
    np.testing.assert_allclose(result["intercept"], weights[0], atol=1e-8)
    np.testing.assert_allclose(
        result["rmse"], np.sqrt(np.mean((design @ weights - y) ** 2))
    )
    assert set(result["n_examples"].to_pylist()) == {len(y)}


def test_completion_is_no_worse_than_mean_imputed_svd(spark, tables):
    source_sql = "FROM matrix_cells WHERE tag = 'X' AND isfinite(v)"
    observed = pivot(
        run_duckdb_sql(
            tables, f"SELECT i, j, max(v) AS v {source_sql} GROUP BY i, j"
        ).to_pandas()
    )
    held_out_mask = (
        np.add.outer(observed.index.to_numpy(), observed.columns.to_numpy()) % 10 == 0
    )
    training = observed.mask(held_out_mask)
    u, s, vt = np.linalg.svd(training.fillna(training.mean()), full_matrices=False)
    baseline = (u[:, :4] * s[:4]) @ vt[:4]
    eval_mask = held_out_mask & observed.notna().to_numpy()

    result = (
        matrices.matrix_completion(spark, tables).toPandas().sort_values(["i", "j"])
    )
    actual = observed.to_numpy()[eval_mask]
    np.testing.assert_array_equal(result["actual"], actual)
    assert np.linalg.norm(result["predicted"] - actual) <= np.linalg.norm(
        baseline[eval_mask] - actual
    )
