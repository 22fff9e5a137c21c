"""Test matrix operators against NumPy, including the code paths for large and skewed inputs."""

from fractions import Fraction

import numpy as np
import pytest

from tests.support import frame, rows, to_dense_array, to_coo_df
from ticklab.matrix import blocked, iterative, product, regression, sketches, spectral
from ticklab.matrix.completion import factorise


def random_skewed_matrix(n_rows: int, n_cols: int, seed: int = 0) -> np.ndarray:
    """Generate a sparse matrix of small integers with a dense first row and column."""
    rng = np.random.default_rng(seed)
    values = rng.integers(-3, 4, (n_rows, n_cols)).astype(float)
    values[1:, 1:] *= rng.random((n_rows - 1, n_cols - 1)) < 0.2
    return values


A = random_skewed_matrix(14, 11)
B = random_skewed_matrix(11, 17, seed=1)


@pytest.mark.parametrize("groups", [1, 3, 20])
def test_sparse_product_is_independent_of_group_count(spark, either_size, groups):
    result = product.multiply(
        to_coo_df(spark, A), to_coo_df(spark, B), groups
    ).toArrow()
    assert result.num_rows == np.count_nonzero(A @ B)
    np.testing.assert_array_equal(to_dense_array(result, (14, 17)), A @ B)


@pytest.mark.parametrize(
    ("groups", "tile_edge", "inner_edge"), [(1, 4, 1), (5, 99, 3), (20, 9, 99)]
)
def test_dense_product_is_independent_of_tiling(spark, groups, tile_edge, inner_edge):
    a = random_skewed_matrix(14, 30)
    b = random_skewed_matrix(30, 17, seed=1)
    operands = blocked.Operands.of(to_coo_df(spark, a), to_coo_df(spark, b))
    result = blocked.dense_product(operands, groups, tile_edge, inner_edge).toArrow()
    np.testing.assert_array_equal(to_dense_array(result, (14, 17)), a @ b)


@pytest.mark.parametrize("inner", [5, 60])
def test_projection_deduplicates_cells_by_max_finite_value(spark, either_size, inner):
    matrix = random_skewed_matrix(20, inner + 2)
    projection = random_skewed_matrix(inner, 3, seed=1)
    projection[:, 0] = 1
    cells = [
        ("X", i, j, value)
        for (i, j), v in np.ndenumerate(matrix)
        for value in (v, v, v - 1, None, np.nan, np.inf)
    ]
    raw_df = frame(
        spark, [*cells, ("Y", 0, 0, 9.0)], "tag string, i bigint, j bigint, v double"
    )
    result = product.project(raw_df, "X", to_coo_df(spark, projection)).toArrow()
    expected = matrix[:, :inner] @ projection
    assert result.num_rows == np.count_nonzero(expected)
    np.testing.assert_array_equal(to_dense_array(result, expected.shape), expected)


def test_empty_projection_matrix_returns_no_rows(spark):
    raw_df = frame(
        spark, [("X", 0, 0, 1.0)], "tag string, i bigint, j bigint, v double"
    )
    assert not rows(product.project(raw_df, "X", to_coo_df(spark, np.zeros((1, 1)))))


def test_product_drops_exact_zeros_and_keeps_tiny_values(spark):
    a = np.array([[1.0, 1.0]])
    b = np.array([[1.0, 1e-200], [-1.0, 0.0]])
    assert rows(product.multiply(to_coo_df(spark, a), to_coo_df(spark, b))) == [
        (0, 1, 1e-200)
    ]


@pytest.mark.parametrize("exponent", [1, 2, 3, 6])
def test_matrix_power_matches_numpy(spark, exponent):
    matrix = random_skewed_matrix(8, 8)
    result = product.power(to_coo_df(spark, matrix), exponent).toArrow()
    np.testing.assert_array_equal(
        to_dense_array(result, (8, 8)), np.linalg.matrix_power(matrix, exponent)
    )


def test_masked_product_returns_only_positions_in_mask(spark, either_size):
    mask = random_skewed_matrix(16, 17, seed=2)
    result = product.multiply_masked(
        *(to_coo_df(spark, m) for m in (A, B, mask))
    ).toArrow()
    np.testing.assert_array_equal(to_dense_array(result, mask.shape, "mask_v"), mask)
    expected = np.pad(A @ B, ((0, 2), (0, 0))) * (mask != 0)
    np.testing.assert_array_equal(to_dense_array(result, mask.shape), expected)


def test_gram_returns_upper_triangle(spark, either_size):
    result = product.gram(to_coo_df(spark, A)).toArrow()
    np.testing.assert_array_equal(to_dense_array(result, (11, 11)), np.triu(A.T @ A))


def test_similar_columns_handles_dense_row(spark, either_size):
    values = random_skewed_matrix(6, 30)
    values[0] = 4
    unit_columns = values / np.linalg.norm(values, axis=0)
    cosines = np.triu(unit_columns.T @ unit_columns, 1)
    result = sketches.similar_columns(to_coo_df(spark, values), 0.75).toArrow()
    np.testing.assert_allclose(
        to_dense_array(result, (30, 30), "cosine"), cosines * (cosines >= 0.75)
    )


def test_similar_columns_handles_sparse_and_dense_columns(spark, either_size):
    rng = np.random.default_rng(5)
    base_columns = rng.normal(size=(200, 3)) * 0.97 ** np.arange(200)[:, None]
    values = (
        np.tile(base_columns, 16)
        * rng.normal(1, 0.6, (200, 48))
        * rng.choice([-2, 1], 48)
    )
    values *= np.arange(200)[:, None] < np.repeat([1, 3, 20, 63, 64, 65, 66, 200], 6)
    unit_columns = values / np.linalg.norm(values, axis=0)
    cosines = np.triu(unit_columns.T @ unit_columns, 1)
    result = sketches.similar_columns(to_coo_df(spark, values), 0.7).toArrow()
    assert result.num_rows == np.count_nonzero(cosines >= 0.7)
    np.testing.assert_allclose(
        to_dense_array(result, (48, 48), "cosine"), cosines * (cosines >= 0.7)
    )


def test_large_inner_dimension_is_sketched_within_error_bound(spark):
    rng = np.random.default_rng(4)
    a = rng.random((3, 2000))
    b = rng.random((2000, 4))
    result = sketches.approximate_product(
        to_coo_df(spark, a), to_coo_df(spark, b), 0.3
    ).toArrow()
    error = np.linalg.norm(to_dense_array(result, (3, 4), "est_v") - a @ b)
    assert 1e-6 < error <= 0.3 * np.linalg.norm(a) * np.linalg.norm(b)


@pytest.mark.parametrize("scale", [1e-60, 1.0])
def test_power_iteration_avoids_underflow(spark, either_size, scale):
    matrix = np.abs(random_skewed_matrix(15, 15)) + np.eye(15)
    x = np.linalg.matrix_power(matrix, 4) @ np.ones(15)
    result = (
        iterative.power_iteration(to_coo_df(spark, matrix * scale), 4)
        .toArrow()
        .sort_by("i")
    )
    np.testing.assert_allclose(result["x"], x / np.linalg.norm(x))


def test_power_iteration_returns_zero_for_acyclic_graph(spark):
    result = iterative.power_iteration(to_coo_df(spark, np.eye(3, k=1)), 4)
    assert rows(result) == [(i, 0.0, 0.0) for i in range(3)]


def test_pagerank_meets_tolerance_with_high_in_degree_node(spark, either_size):
    adjacency = np.eye(60, k=-1)
    adjacency[10:, 9], adjacency[0, 0] = -50, 1
    transition_matrix = np.abs(adjacency) / np.abs(adjacency).sum(axis=1, keepdims=True)
    expected = np.linalg.solve(np.eye(60) - 0.5 * transition_matrix.T, np.ones(60))
    result = (
        iterative.pagerank(to_coo_df(spark, adjacency), 0.5, 0.01)
        .toArrow()
        .sort_by("i")
    )
    np.testing.assert_allclose(result["x"], expected, rtol=0.01)


def test_reachability_traverses_entire_cycle(spark, either_size):
    result = iterative.reachability(to_coo_df(spark, np.roll(np.eye(9), 1, axis=1)))
    assert rows(result) == [
        (i, j, (j - i - 1) % 9 + 1) for i in range(9) for j in range(9)
    ]


def test_truncated_svd_caps_components_at_matrix_rank(spark):
    low_rank = random_skewed_matrix(20, 2) @ random_skewed_matrix(2, 15, seed=1)
    svd = spectral.truncated_svd(to_coo_df(spark, low_rank), 3)
    np.testing.assert_allclose(svd.values, np.linalg.svdvals(low_rank)[:2], rtol=1e-6)


@pytest.mark.parametrize("outliers", [(1e6,), (1e8,), (1e10, 1e5)])
def test_truncated_svd_is_accurate_for_ill_conditioned_matrix(spark, outliers):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(60, 40)) * (rng.random((60, 40)) < 0.2)
    matrix[range(len(outliers)), range(len(outliers))] = outliers
    svd = spectral.truncated_svd(to_coo_df(spark, matrix), 3)
    w = np.array(svd.vectors.toArrow().sort_by("i")["loadings"].to_pylist())
    np.testing.assert_allclose(svd.values, np.linalg.svdvals(matrix)[:3], rtol=1e-4)
    np.testing.assert_allclose(w.T @ w, np.eye(3), atol=1e-8)
    residuals = np.linalg.norm(matrix.T @ (matrix @ w) - svd.values**2 * w, axis=0)
    assert (residuals <= 0.01 * svd.values**2).all()


def test_repeated_singular_values_have_orthogonal_vectors(spark):
    svd = spectral.truncated_svd(to_coo_df(spark, 2 * np.eye(20)), 3)
    vectors = np.array(svd.vectors.toArrow()["loadings"].to_pylist())
    np.testing.assert_allclose(svd.values, 2)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(3), atol=1e-9)


@pytest.mark.parametrize("direct_order", [0, 100])
def test_ridge_includes_examples_with_all_zero_features(spark, direct_order):
    x = random_skewed_matrix(25, 3)
    x[5:9] = 0
    y = np.arange(20.0) % 7
    design = np.column_stack([np.ones(20), x[:20]])
    expected = np.linalg.solve(design.T @ design + np.diag([0, 2, 2, 2]), design.T @ y)
    target_df = frame(spark, enumerate(y), "i bigint, v double")
    fit = (
        regression.ridge(to_coo_df(spark, x), target_df, 2.0, direct_order)
        .toArrow()
        .sort_by("j")
    )
    np.testing.assert_allclose(fit["coefficient"], expected[1:])
    np.testing.assert_allclose(fit["intercept"], expected[0])


@pytest.mark.parametrize("direct_order", [0, 100])
def test_ridge_is_numerically_stable_with_large_offset_and_small_residuals(
    spark, direct_order
):
    rng = np.random.default_rng(5)
    x = 1e6 + rng.normal(size=(200, 3)) * [1e5, 1e3, 10]
    y = x @ [2.0, -1.0, 0.5] + rng.normal(0, 0.01, 200)
    # Run Gauss-Jordan elimination on exact fractions; float error would be as large as the tolerance.
    exact_data = np.vectorize(Fraction)(np.column_stack([np.ones(200), x, y]))
    augmented = (exact_data.T @ exact_data + np.diag([0, 1, 1, 1, 0]))[:4]
    for row in range(4):
        augmented[row] /= augmented[row, row]
        other_rows = np.arange(4) != row
        augmented[other_rows] -= np.outer(augmented[other_rows, row], augmented[row])
    intercept, *weights = augmented[:, 4].astype(float)

    target_df = frame(spark, enumerate(y), "i bigint, v double")
    fit = (
        regression.ridge(to_coo_df(spark, x), target_df, 1.0, direct_order)
        .toArrow()
        .sort_by("j")
    )
    expected = {
        "coefficient": weights,
        "intercept": intercept,
        "rmse": np.std(y - x @ weights),
    }
    for column, value in expected.items():
        np.testing.assert_allclose(
            fit[column], value, rtol=0, atol=1e-6, err_msg=column
        )


def test_completion_recovers_a_low_rank_matrix(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(80, 2)) @ rng.normal(size=(2, 12)) + 5
    cells_df = to_coo_df(spark, values)
    factors = factorise(cells_df.where("(i + j) % 10 <> 0"), 2)
    cold_start_df = frame(spark, [(0, 99, 0.0)], "i bigint, j bigint, v double")
    predictions_pdf = factors.predict(
        cells_df.where("(i + j) % 10 = 0").union(cold_start_df)
    ).toPandas()
    assert (
        np.sqrt(np.mean((predictions_pdf["predicted"] - predictions_pdf["v"]) ** 2))
        < 0.1 * values.std()
    )
