"""Products, decompositions and model fits for the typed matrices in ``matrix_cells``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.jobs.completion import complete_matrix
from ticklab.matrix import (
    blocked,
    cells,
    iterative,
    product,
    regression,
    sketches,
    spectral,
)
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import load_matrices
from ticklab.sources.tables import load
from ticklab.storage.scratch import scratch_path

_A, _B, _D, _E, _G = map(sql.matrix, "ABDEG")


def matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each matrix's shape, density and row/column skew, to pick a multiplication method."""
    return cells.shape_stats(load(spark, data_dir, "matrix_cells"))


MATRIX_SHAPES_SQL = """
SELECT tag, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(*) AS n_cells,
       max(in_row) AS max_row_cells, max(in_column) AS max_col_cells,
       n_cells / n_rows / n_cols AS density
FROM (SELECT tag, i, j, count(*) OVER (PARTITION BY tag, i) AS in_row,
             count(*) OVER (PARTITION BY tag, j) AS in_column
      FROM matrix_cells WHERE isfinite(v) GROUP BY tag, i, j HAVING max(v) <> 0)
GROUP BY tag
"""


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse matrices A and B, which are heavily skewed on a few inner indexes."""
    return product.multiply(*load_matrices(spark, data_dir, "AB"))


SPARSE_MATRIX_PRODUCT_SQL = f"SELECT * FROM {sql.product(_A, _B)}"


def blocked_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the dense matrices D and E on a 12 by 12 block grid."""
    return blocked.multiply_blocked(*load_matrices(spark, data_dir, "DE"), groups=12)


BLOCKED_MATRIX_PRODUCT_SQL = f"""
WITH d AS (SELECT * FROM {_D} WHERE i >= 0 AND j >= 0),
     e AS (SELECT * FROM {_E} WHERE i >= 0 AND j >= 0)
SELECT *, CAST(floor(i / (SELECT ceil((max(i) + 1) / 12) FROM d)) AS INT) AS row_block,
       CAST(floor(j / (SELECT ceil((max(j) + 1) / 12) FROM e)) AS INT) AS col_block
FROM {sql.product("d", "e")}
"""

LOAD_GRIDS = (1, 5, 12)


def matrix_block_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells and multiplications per block of A @ B at three grid sizes, to measure skew."""
    return blocked.block_loads(*load_matrices(spark, data_dir, "AB"), LOAD_GRIDS)


MATRIX_BLOCK_LOADS_SQL = f"""
WITH a AS (SELECT *, floor(i / ceil((max(i) OVER () + 1) / n_groups)) AS row_block
           FROM (SELECT *, {sql.unnest_values(LOAD_GRIDS, "n_groups")} FROM {_A}
                 WHERE i >= 0 AND j >= 0)),
     b AS (SELECT *, floor(j / ceil((max(j) OVER () + 1) / n_groups)) AS col_block
           FROM (SELECT *, {sql.unnest_values(LOAD_GRIDS, "n_groups")} FROM {_B}
                 WHERE i >= 0 AND j >= 0)),
     blocks AS (SELECT *, CAST(unnest(range(n_groups)) AS INT) AS col_block
                FROM (SELECT *, CAST(unnest(range(n_groups)) AS INT) AS row_block
                      FROM (SELECT {sql.unnest_values(LOAD_GRIDS, "n_groups", "INT")})))
SELECT blocks.*, coalesce(a_cells, 0) AS a_cells, coalesce(b_cells, 0) AS b_cells,
       coalesce(n_terms, 0) AS n_terms
FROM blocks
LEFT JOIN (SELECT n_groups, row_block, count(*) AS a_cells FROM a GROUP BY ALL)
    USING (n_groups, row_block)
LEFT JOIN (SELECT n_groups, col_block, count(*) AS b_cells FROM b GROUP BY ALL)
    USING (n_groups, col_block)
LEFT JOIN (SELECT a.n_groups, row_block, col_block, count(*) AS n_terms
           FROM a JOIN b ON a.j = b.i AND a.n_groups = b.n_groups GROUP BY ALL)
    USING (n_groups, row_block, col_block)
"""


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse matrix A by the dense vector V, whose length scales with A."""
    raw_cells = load(spark, data_dir, "matrix_cells")
    return product.multiply_vector(
        cells.matrix(raw_cells, "A"), cells.vector(raw_cells, "V")
    ).drop("n_cells")


MATRIX_VECTOR_PRODUCT_SQL = f"SELECT i, v FROM {sql.multiply_by_vector(_A)}"


def tall_matrix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the rows of the tall matrix X onto the columns of the small matrix W."""
    raw_cells = load(spark, data_dir, "matrix_cells")
    return product.project(raw_cells, "X", cells.matrix(raw_cells, "W"))


TALL_MATRIX_PROJECTION_SQL = (
    f"SELECT * FROM {sql.product(sql.matrix('X'), sql.matrix('W'))}"
)


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inner product and cosine similarity of each overlapping pair of columns of A."""
    return product.gram(*load_matrices(spark, data_dir, "A"))


GRAM_MATRIX_SQL = f"""
WITH a AS (SELECT *, sqrt(sum(v * v) OVER (PARTITION BY j)) AS length FROM {_A})
SELECT x.j AS i, y.j AS j, sum(x.v * y.v) AS v, count(*) AS n_shared,
       sum(x.v * y.v) / max(x.length * y.length) AS cosine
FROM a x JOIN a y ON x.i = y.i AND x.j <= y.j GROUP BY x.j, y.j HAVING sum(x.v * y.v) <> 0
"""


def matrix_chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain product A @ B @ G."""
    return product.multiply_chain(*load_matrices(spark, data_dir, "ABG"))


MATRIX_CHAIN_PRODUCT_SQL = f"SELECT * FROM {sql.product(sql.product(_A, _B), _G)}"


def masked_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute A @ B and the residual G - A @ B at the nonzero positions of G only."""
    masked_product = product.multiply_masked(*load_matrices(spark, data_dir, "ABG"))
    return masked_product.selectExpr("i", "j", "v", "n_terms", "mask_v - v AS residual")


MASKED_MATRIX_PRODUCT_SQL = f"""
SELECT g.i, g.j, coalesce(sum(a.v * b.v), 0) AS v, count(b.v) AS n_terms,
       g.v - coalesce(sum(a.v * b.v), 0) AS residual
FROM {_G} g LEFT JOIN {_A} a ON a.i = g.i LEFT JOIN {_B} b ON b.i = a.j AND b.j = g.j
GROUP BY g.i, g.j, g.v
"""


def product_row_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest cells in each row of A @ B."""
    return product.top_cells(sparse_matrix_product(spark, data_dir), 5)


PRODUCT_ROW_TOP_K_SQL = f"""
SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS INT) AS place, j, v
FROM {sql.product(_A, _B)} QUALIFY place <= 5
"""


def matrix_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise the sparse square matrix G to the fifth power."""
    return product.power(*load_matrices(spark, data_dir, "G"), exponent=5)


MATRIX_POWER_SQL = f"""
WITH g AS {_G}, g2 AS {sql.product("g", "g")}, g3 AS {sql.product("g2", "g")},
     g4 AS {sql.product("g3", "g")}
SELECT * FROM {sql.product("g4", "g")}
"""


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant eigenvector and eigenvalue of G with 20 power iterations."""
    return iterative.power_iteration(*load_matrices(spark, data_dir, "G"), steps=20)


def sparse_linear_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the PageRank of G with a base score of 1 per index and a damping factor of 0.5."""
    return iterative.pagerank(
        *load_matrices(spark, data_dir, "G"), damping=0.5, tolerance=1e-4
    )


def matrix_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of G, with the minimum hop count for each reachable pair."""
    return iterative.reachability(*load_matrices(spark, data_dir, "G"))


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three largest singular values of A and their right singular vectors."""
    svd = spectral.truncated_svd(*load_matrices(spark, data_dir, "A"), rank=3)
    return svd.to_frame("j", "singular_value")


def approx_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost and estimated output size of four sparse products without computing them."""
    a, b, g = load_matrices(spark, data_dir, "ABG")
    a_t = cells.transpose(a)
    return sketches.estimate_product_sizes(
        {"a_b": (a, b), "at_a": (a_t, a), "a_at": (a, a_t), "g_g": (g, g)}
    )


def approx_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate D @ E to within 5% of the product of their norms, for any inner dimension."""
    return sketches.approximate_product(
        *load_matrices(spark, data_dir, "DE"), error=0.05
    )


def approx_similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column pairs of A with cosine similarity >= 0.7, without computing all products."""
    similar_pairs = sketches.similar_columns(
        *load_matrices(spark, data_dir, "A"), threshold=0.7
    )
    return similar_pairs.withColumnRenamed("cosine", "est_cosine")


def matrix_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of the target Y on the columns of the tall matrix X."""
    raw_cells = load(spark, data_dir, "matrix_cells")
    return regression.ridge(
        cells.matrix(raw_cells, "X"), cells.vector(raw_cells, "Y"), penalty=1.0
    )


def matrix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every tenth anti-diagonal of X and predict it from rank-4 factors of the rest."""
    observed_cells = cells.stored_cells(load(spark, data_dir, "matrix_cells"), "X")
    is_held_out = F.expr("(i % 10 + j % 10) % 10 = 0")
    return complete_matrix(
        observed_cells, is_held_out, 4, scratch_path(spark, "factors")
    ).predictions
