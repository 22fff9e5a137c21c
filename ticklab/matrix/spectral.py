"""Leading eigenvectors and singular vectors of matrices too large for a single machine.

The solver is a restarted block Rayleigh-Ritz iteration similar to LOBPCG (Knyazev, 2001). Its
basis is a DataFrame with one row per index. Only the basis's Gram matrix, a few dozen rows and
columns regardless of the problem size, is collected to the client.

Eigenvalues far below the largest are lost in its rounding error. They are computed in a further
run, at their own scale, after the larger ones have been locked and deflated.
"""

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_normal
from ticklab.functions.numeric import or_zero
from ticklab.matrix.arrays import (
    PARTIAL_SUM_SCHEMA,
    to_partial_sum,
    matrix_to_arrow,
    arrow_to_matrix,
    collect_sum,
)
from ticklab.matrix.cells import TRANSPOSE_EXPRS
from ticklab.matrix.iterative import LinearMap, linear_map
from ticklab.storage.scratch import Sized, Staged, ensure_sized, stage

_MAX_STEPS = 1000

# A single run resolves eigenvalues down to this fraction of its largest.
_RESOLUTION_THRESHOLD = 1e-4

# Eigenvalues below this fraction of the overall largest are numerically zero.
_ROUNDOFF_TOLERANCE = 1e-25


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, and eigenvectors as a ``loadings`` array per index ``i``."""

    values: np.ndarray
    vectors: DataFrame

    def to_frame(self, index: str, value: str) -> DataFrame:
        """Return one row per 1-based ``component`` and index, with its value and ``loading``."""
        values = F.lit(self.values.tolist()).cast("array<double>")
        return (
            self.vectors.select("i", F.posexplode("loadings").alias("at", "loading"))
            .select(F.col("at") + 1, "i", F.get(values, "at"), "loading")
            .toDF("component", index, value, "loading")
        )


def _basis_and_image(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.hstack(
        [arrow_to_matrix(batch["basis"], width), arrow_to_matrix(batch["image"], width)]
    )


def _partial_gram(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((2 * width, 2 * width))
    for batch in batches:
        block = _basis_and_image(batch, width)
        gram += block.T @ block
    yield to_partial_sum(gram)


def _gram(state: DataFrame, width: int) -> np.ndarray:
    partial_sums = state.drop("i").mapInArrow(
        partial(_partial_gram, width=width), PARTIAL_SUM_SCHEMA
    )
    return collect_sum(partial_sums).reshape(2 * width, 2 * width)


def _combination_norms(coeffs: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Return the norms of the linear combinations defined by the columns of ``coeffs``."""
    return np.sqrt(np.maximum(np.einsum("ij,ik,kj->j", coeffs, gram, coeffs), 0))


def _orthonormalise(coeffs: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Orthonormalise the columns of ``coeffs`` under ``gram``, dropping dependent directions."""
    norms = _combination_norms(coeffs, gram)
    coeffs = coeffs[:, norms > 0] / norms[norms > 0]
    eigenvalues, eigenvectors = np.linalg.eigh(coeffs.T @ gram @ coeffs)
    independent = eigenvalues > 1e-9
    return coeffs @ eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])


class _RitzPairs:
    """Rayleigh-Ritz eigenpair estimates, computed from the Gram matrix of a basis and its image.

    Vectors are represented as columns of coefficients on the basis followed by its image. Each
    vector's image is stored minus its entry in ``shifts`` times the vector. For a good estimate
    this leaves only the residual, so even tiny residuals can be measured.
    """

    def __init__(
        self, gram: np.ndarray, shifts: np.ndarray, tolerance: float, floor: float
    ):
        width = len(gram) // 2
        self._overlap = gram[:width, :width]
        self._shifts = shifts
        self._projected = projected = gram[:width, width:] + self._overlap * shifts
        ortho_basis = _orthonormalise(np.eye(width), self._overlap)
        eigenvalues, eigenvectors = np.linalg.eigh(
            ortho_basis.T @ (projected + projected.T) @ ortho_basis / 2
        )
        self.values = eigenvalues[::-1]
        self._weights = ortho_basis @ eigenvectors[:, ::-1]
        self._residuals = self._shifted_image(self._weights, self.values)
        self._errors = _combination_norms(self._residuals, gram)
        self.resolved = self.values > max(
            _RESOLUTION_THRESHOLD * eigenvalues[-1], floor
        )
        self.settled = ~self.resolved | (self._errors <= tolerance * self.values)

    def _shifted_image(self, weights: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return np.vstack([weights * (self._shifts[:, None] - shifts), weights])

    def vectors(self, count: int) -> np.ndarray:
        """Return the coefficients of the ``count`` leading Ritz vectors."""
        leading = self._weights[:, :count]
        return np.vstack([leading, np.zeros_like(leading)])

    def restart(self, block_size: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return coefficients for the next ``basis``, ``image`` and ``fresh``, and their shifts.

        The basis retains the leading Ritz vectors, extended to span the previous iteration's
        leading ones. The new search directions in ``fresh`` are the unconverged residuals.
        """
        leading, trailing = np.hsplit(self._weights, [2 * block_size])
        next_basis = np.hstack(
            [
                leading,
                trailing @ np.linalg.qr(trailing.T @ self._overlap[:, :block_size])[0],
            ]
        )
        unconverged = np.flatnonzero(~self.settled[:block_size])
        shifts = np.einsum("ij,ij->j", next_basis, self._projected @ next_basis)
        coeffs = {
            "basis": np.vstack([next_basis, np.zeros_like(next_basis)]),
            "image": self._shifted_image(next_basis, shifts),
            "fresh": self._residuals[:, unconverged] / self._errors[unconverged],
        }
        return coeffs, np.pad(shifts, (0, len(unconverged)))


def _rotate(
    batches: Iterator[pa.RecordBatch], width: int, mixes: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = _basis_and_image(batch, width)
        rotated = {
            name: matrix_to_arrow(block @ coeffs) for name, coeffs in mixes.items()
        }
        yield pa.record_batch({"i": batch["i"], **rotated})


def _linear_combinations(
    state: DataFrame, width: int, **mixes: np.ndarray
) -> DataFrame:
    """Combine the basis and its image into one array column per coefficient matrix in ``mixes``."""
    array_fields = ", ".join(f"{name} array<double>" for name in mixes)
    schema = f"i {state.schema['i'].dataType.simpleString()}, {array_fields}"
    return state.mapInArrow(partial(_rotate, width=width, mixes=mixes), schema)


def _array_to_columns(
    vectors: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    return vectors.select(
        "i", *(F.get(column, idx).alias(name) for idx, name in enumerate(names))
    )


def _extend_basis(state: DataFrame, linear_op: LinearMap, count: int) -> DataFrame:
    """Append the ``count`` vectors in ``fresh`` to the basis, and their products to its image."""
    names = [f"x{idx}" for idx in range(count)]
    new_vectors = _array_to_columns(state, "fresh", names)
    return state.join(linear_op(new_vectors, names).hint("merge"), "i", "left").select(
        "i",
        F.concat("basis", "fresh").alias("basis"),
        F.concat("image", F.array(*map(or_zero, names))).alias("image"),
    )


def _initial_state(
    indexes: DataFrame, initial_vectors: Column, linear_op: LinearMap, count: int
) -> Staged:
    empty_array = F.array().cast("array<double>")
    pending = indexes.withColumns(
        {"basis": empty_array, "image": empty_array, "fresh": initial_vectors}
    )
    return stage(_extend_basis(pending, linear_op, count))


def _solve_eigenpairs(
    linear_op: LinearMap,
    indexes: DataFrame,
    count: int,
    spare: int,
    tolerance: float,
    floor: float,
) -> Eigenpairs:
    """Compute up to ``count`` leading eigenpairs, keeping those resolved and above ``floor``."""
    block_size = count + spare
    random_vectors = F.transform(
        F.lit(list(range(block_size))), lambda seed: hash_normal("i", seed)
    )
    state = _initial_state(indexes, random_vectors, linear_op, block_size)
    shifts = np.zeros(block_size)
    if not state.rows:
        return Eigenpairs(np.empty(0), state.frame.selectExpr("i", "basis AS loadings"))
    for _ in range(_MAX_STEPS):
        width = len(shifts)
        estimates = _RitzPairs(_gram(state.frame, width), shifts, tolerance, floor)
        if estimates.settled[:count].all():
            n_resolved = np.count_nonzero(estimates.resolved[:count])
            loadings = _linear_combinations(
                state.frame, width, loadings=estimates.vectors(n_resolved)
            )
            return Eigenpairs(estimates.values[:n_resolved], loadings)
        coeffs, shifts = estimates.restart(block_size)
        pending = _linear_combinations(state.frame, width, **coeffs)
        previous_state = state
        state = stage(_extend_basis(pending, linear_op, coeffs["fresh"].shape[1]))
        previous_state.discard()
    raise ArithmeticError(f"the eigenvectors did not settle in {_MAX_STEPS} steps")


def _refine_eigenpairs(pairs: Eigenpairs, linear_op: LinearMap) -> Eigenpairs:
    """Run one power iteration to suppress components belonging to much smaller eigenvalues."""
    count = len(pairs.values)
    state = _initial_state(pairs.vectors, F.col("loadings"), linear_op, count).frame
    inv_cholesky = np.linalg.inv(
        np.linalg.cholesky(_gram(state, count)[count:, count:])
    ).T
    vectors = _linear_combinations(
        state, count, loadings=np.vstack([np.zeros_like(inv_cholesky), inv_cholesky])
    )
    return Eigenpairs(pairs.values, stage(vectors).frame)


def _orthogonalise(
    locked: Eigenpairs, vectors: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Subtract from each named column its projection onto the locked eigenvectors."""
    locked_cols = [F.get("loadings", idx) for idx in range(len(locked.values))]
    joined = locked.vectors.join(vectors.hint("merge"), "i", "left").fillna(
        0.0, list(names)
    )
    dot_products = {
        name: F.array(*(F.sum(loading * F.col(name)) for loading in locked_cols))
        for name in names
    }
    staged = stage(joined, **dot_products)
    projections = {
        name: sum(map(operator.mul, locked_cols, staged.facts[name])) for name in names
    }
    return staged.frame.select(
        "i", *((F.col(name) - projections[name]).alias(name) for name in names)
    )


def _deflate(linear_op: LinearMap, locked: Eigenpairs) -> LinearMap:
    """Restrict the linear map to the orthogonal complement of the locked eigenvectors."""
    project = partial(_orthogonalise, locked)
    return lambda vectors, names: project(
        linear_op(project(vectors, names), names), names
    )


def _merge_eigenpairs(first: Eigenpairs, second: Eigenpairs) -> Eigenpairs:
    """Concatenate two sets of eigenpairs, reorthogonalising the second to remove rounding error."""
    if not (names := [f"x{idx}" for idx in range(len(second.values))]):
        return first
    orthogonalised = _orthogonalise(
        first, _array_to_columns(second.vectors, "loadings", names), names
    )
    loadings = F.concat("loadings", F.array(*names)).alias("loadings")
    vectors = first.vectors.join(orthogonalised, "i").select("i", loadings)
    return Eigenpairs(np.append(first.values, second.values), vectors)


def leading_eigenpairs(
    linear_op: LinearMap,
    indexes: DataFrame,
    count: int,
    tolerance: float,
    spare: int = 5,
    floor: float = 0.0,
) -> Eigenpairs:
    """Compute the ``count`` largest nonzero eigenpairs of a symmetric positive semidefinite map.

    Each has a residual of at most ``tolerance`` times its eigenvalue. ``spare`` is the number of
    oversampling vectors; more of them raise the cost per iteration but reduce the iterations needed.
    """
    pairs = _solve_eigenpairs(linear_op, indexes, count, spare, tolerance, floor)
    if len(pairs.values):
        pairs = _refine_eigenpairs(pairs, linear_op)
    if len(pairs.values) in (0, count):
        return pairs
    deflated_op = _deflate(linear_op, pairs)
    n_remaining = count - len(pairs.values)
    floor = max(floor, _ROUNDOFF_TOLERANCE * pairs.values[0])
    return _merge_eigenpairs(
        pairs,
        leading_eigenpairs(deflated_op, indexes, n_remaining, tolerance, spare, floor),
    )


def pad_with_zero_eigenpairs(nonzero: Eigenpairs, count: int) -> Eigenpairs:
    """Pad a map's full set of nonzero eigenpairs to ``count`` with arbitrary null-space vectors."""
    if (n_missing := count - len(nonzero.values)) <= 0:
        return nonzero
    projection = partial(_orthogonalise, nonzero)
    null_space = _solve_eigenpairs(
        projection, nonzero.vectors.select("i"), n_missing, count, 1e-10, 0.0
    )
    return _merge_eigenpairs(
        nonzero, Eigenpairs(0 * null_space.values, null_space.vectors)
    )


@contextmanager
def product_map(first: Sized, second: Sized) -> Iterator[LinearMap]:
    """Yield a linear map that applies two matrices in order without materialising their product."""
    with linear_map(first) as apply_first, linear_map(second) as apply_second:
        yield lambda vectors, names: apply_second(apply_first(vectors, names), names)


def truncated_svd(
    cells: DataFrame | Sized, rank: int, tolerance: float = 1e-3
) -> Eigenpairs:
    """Compute the ``rank`` largest nonzero singular values and their right singular vectors."""
    cells = ensure_sized(cells)
    column_indexes = cells.frame.selectExpr("j AS i").distinct()
    with product_map(cells, cells.select(*TRANSPOSE_EXPRS)) as gram_op:
        gram_pairs = leading_eigenpairs(gram_op, column_indexes, rank, tolerance)
    return Eigenpairs(np.sqrt(gram_pairs.values), gram_pairs.vectors)
