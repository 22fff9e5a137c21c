"""Iterative algorithms that repeatedly multiply by the same sparse matrix.

Vectors stay distributed and are checkpointed to a scratch table every few steps, so losing an
executor only requires recomputing those steps rather than the full lineage.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import or_zero
from ticklab.matrix.cells import TRANSPOSE_EXPRS
from ticklab.operators import skew
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Sized, ensure_sized, stage

LinearMap = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Multiplies a matrix by each of the named columns of a DataFrame indexed by ``i``."""

STEPS_PER_STAGE = 5

# While a vector's norm is in this range, neither its entries nor their squares lose precision.
_SAFE_NORM_RANGE = (1e-100, 1e100)

# Below this tolerance, rounding errors could prevent convergence.
_MIN_TOLERANCE = 1e-10


def _find_hot_columns(cells: Sized) -> Sized | None:
    if cells.rows <= skew.get_setting(cells.frame.sparkSession, skew.TASK_ROWS):
        return None
    counts = cells.frame.groupBy("j").agg(
        F.count("*").alias("n_left"), F.lit(1).alias("n_right")
    )
    hot_keys = skew.find_hot_keys(counts, ["j"], split_right=False)
    return hot_keys if hot_keys.rows else None


@contextmanager
def linear_map(cells: DataFrame | Sized) -> Iterator[LinearMap]:
    """Cache a matrix partitioned and sorted by column, so that products do not reshuffle it.

    Hot columns are salted across several tasks. Materialise the products before the context exits.
    """
    cells = ensure_sized(cells)
    df, keys, hot_keys = (
        cells.frame.selectExpr("i", "j", "v AS cell"),
        ["j"],
        _find_hot_columns(cells),
    )
    if hot_keys:
        df, keys = skew.salt_hot_keys(df, hot_keys, ["j"], "left"), [
            "j",
            *skew.SALT_COLUMNS,
        ]
    cached = skew.hash_repartition(df, *keys).sortWithinPartitions(*keys).persist()

    def multiply(vectors: DataFrame, columns: Sequence[str]) -> DataFrame:
        entries = vectors.selectExpr("i AS j", *columns)
        if hot_keys:
            entries = skew.salt_hot_keys(entries, hot_keys, ["j"], "right")
        sums = (F.sum(F.col("cell") * F.col(name)).alias(name) for name in columns)
        return cached.join(entries.hint("merge"), keys).groupBy("i").agg(*sums)

    try:
        yield multiply
    finally:
        cached.unpersist()


def _distinct_indexes(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("explode(array(i, j)) AS i").distinct()


def power_iteration(cells: DataFrame, steps: int) -> DataFrame:
    """Approximate the dominant eigenvector in exactly ``steps`` iterations, starting from all ones.

    Returns the unit vector ``x`` over all indexes, and ``growth``, the norm of the last product.
    The vector is normalised once per stage, or after every step if its norm leaves the safe range.
    """
    if steps < 1:
        raise ValueError(f"the number of steps must be at least 1, not {steps}")
    cells = stage(cells)
    indexes = _distinct_indexes(cells.frame)
    x = indexes.withColumn("x", F.lit(1.0))
    checkpoint = None
    remaining, stage_interval = steps, STEPS_PER_STAGE
    with linear_map(cells) as multiply:
        while remaining:
            # Stage the last step separately so that its growth can be measured.
            n_steps = max(1, min(stage_interval, remaining - 1))
            y = x
            for _ in range(n_steps):
                y = multiply(y, ["x"])
            product = stage(y, length=F.expr("coalesce(sqrt(sum(x * x)), 0)"))
            norm = product.facts["length"]
            if (
                n_steps > 1
                and product.rows
                and not _SAFE_NORM_RANGE[0] < norm < _SAFE_NORM_RANGE[1]
            ):
                stage_interval = 1
                continue
            if checkpoint:
                checkpoint.discard()
            x = product.frame.withColumn("x", F.col("x") / (norm or 1))
            checkpoint, remaining = product, remaining - n_steps
    return indexes.join(x, "i", "left").select(
        "i", or_zero("x").alias("x"), F.lit(norm).alias("growth")
    )


def _damped_transition_matrix(cells: Sized, damping: float) -> DataFrame:
    """Build the transposed, damped transition matrix.

    Explicit zeros on the diagonal keep every index present in each product.
    """
    totals = cells.frame.groupBy("i").agg(F.expr("sum(abs(v)) AS total"))
    return (
        balanced_join(cells.frame, cells.narrowed(totals), ["i"])
        .withColumn("v", F.expr("abs(v) / total") * damping)
        .selectExpr(*TRANSPOSE_EXPRS)
        .unionByName(
            _distinct_indexes(cells.frame).selectExpr("i", "i AS j", "0D AS v")
        )
    )


def pagerank(
    cells: DataFrame, damping: float = 0.5, tolerance: float = 1e-4
) -> DataFrame:
    """Solve ``x = 1 + damping * transpose(P) x``, where ``P`` holds row-normalised absolute values.

    The solution is a series of nonnegative terms, summed one stage at a time. Once a stage adds at
    most ``tolerance`` times the first stage's contribution to every entry, the same holds for each
    later stage and its earlier counterpart. This bounds the relative error for any node degree.
    """
    if not 0 <= damping < 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"damping must be in [0, 1) and the tolerance at least {_MIN_TOLERANCE}"
        )
    cells = stage(cells)
    with linear_map(_damped_transition_matrix(cells, damping)) as multiply:

        def iterate(vector: DataFrame, steps: int) -> DataFrame:
            for _ in range(steps):
                vector = multiply(vector, ["x"]).selectExpr("i", "1 + x AS x")
            return vector

        ones = _distinct_indexes(cells.frame).withColumn("x", F.lit(1.0))
        state = stage(
            iterate(ones, STEPS_PER_STAGE - 1).withColumn("first_x", F.col("x"))
        )
        relative_change = F.expr("coalesce(max((x - last_x) / first_x), 0)")
        while state.facts.get("added", math.inf) > tolerance:
            previous = state.frame.selectExpr("i", "first_x", "x AS last_x").hint(
                "merge"
            )
            next_state = stage(
                iterate(state.frame, STEPS_PER_STAGE).join(previous, "i"),
                added=relative_change,
            )
            state.discard()
            state = next_state
    return state.frame.select("i", "x")


def reachability(cells: DataFrame) -> DataFrame:
    """Return every reachable pair ``i``, ``j`` with its shortest path length as ``hops``.

    Each iteration joins the paths at the current search depth with all known paths. This doubles
    the depth, so the number of iterations is logarithmic in the longest distance.
    """
    hops, max_hops = F.col("hops"), F.max("hops")
    paths = stage(cells.selectExpr("i", "j", "1 AS hops"), furthest=max_hops)
    depth = 1
    while paths.facts["furthest"] == depth:
        frontier = paths.frame.where(hops == depth).selectExpr("i", "j AS k")
        shortest_paths = (
            balanced_join(frontier, paths.select("i AS k", "j", "hops"), ["k"])
            .select("i", "j", (hops + depth).alias("hops"))
            .unionByName(paths.frame)
            .groupBy("i", "j")
            .agg(F.min(hops).alias("hops"))
        )
        next_paths = stage(shortest_paths, furthest=max_hops)
        paths.discard()
        paths, depth = next_paths, 2 * depth
    return paths.frame
