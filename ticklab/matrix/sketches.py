"""Size estimation, approximation and similarity search without computing a full matrix product."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.columns import explode_literals, with_pushdown_barrier
from ticklab.functions.hashing import hash_bernoulli, hash_bucket
from ticklab.functions.numeric import floor_div, is_finite, or_zero
from ticklab.matrix import blocked, product
from ticklab.matrix.cells import TRANSPOSE_EXPRS
from ticklab.operators.skew import (
    TASK_BYTES,
    balanced_join,
    get_setting,
    hash_repartition,
    estimate_task_count,
)
from ticklab.storage.scratch import Sized, stage

# Rows of similar frequency are hashed into this many tiers, so a column has at most a few thousand.
_TIERS_PER_OCTAVE = 64

# Up to this many cells, a row's index entries are paired within one group instead of by a join.
_RARE_ROW_THRESHOLD = 32

# Up to this many cells, a column is copied into each of its index entries.
_SHORT_COLUMN_THRESHOLD = 64


def estimate_product_sizes(
    products: Mapping[str, tuple[DataFrame, DataFrame]], sketch_bits: int = 12
) -> DataFrame:
    """Return the exact ``n_terms`` and an estimated cell count for each named matrix ``product``.

    An output row's columns are the union of the right-hand rows it joins with, so each right-hand
    row is summarised as a HyperLogLog sketch and the sketches are merged per left-hand row. Cost
    scales with the input cells, not the terms. Twelve bits give a relative error of about 1.6%.
    """

    def union_operands(side: int) -> DataFrame:
        dfs = [
            operands[side].select(F.lit(name).alias("product"), "i", "j")
            for name, operands in products.items()
        ]
        return reduce(DataFrame.unionByName, dfs)

    left = union_operands(0).withColumnRenamed("j", "k")
    right = union_operands(1).withColumnRenamed("i", "k")
    sketches = right.groupBy("product", "k").agg(
        F.count("*").alias("n_terms"),
        F.hll_sketch_agg("j", sketch_bits).alias("sketch"),
    )
    row_estimates = (
        balanced_join(left, sketches, ["product", "k"])
        .groupBy("i", "product")
        .agg(
            F.sum("n_terms").alias("n_terms"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_cells"),
        )
    )
    one_row = left.sparkSession.range(1, numPartitions=1)
    product_names = one_row.select(
        explode_literals(products, "string").alias("product")
    )
    return (
        row_estimates.unionByName(product_names, allowMissingColumns=True)
        .groupBy("product")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in ("n_terms", "est_cells")))
    )


def approximate_product(a: DataFrame, b: DataFrame, error: float) -> DataFrame:
    """Return a count sketch estimate ``est_v`` for each nonempty row of ``a`` and column of ``b``.

    The inner dimension is hashed with random signs into a number of buckets that depends only on
    ``error``. The root mean square of the error norm is then at most a third of ``error`` times the
    product of the operand norms. Neighbouring inner indexes never collide, so a small inner
    dimension gives the exact product.
    """
    n_buckets = math.ceil(2 * (3 / error) ** 2)

    def build_sketch(cells: DataFrame, outer: str, inner: str) -> DataFrame:
        bucket = (
            F.pmod(inner, n_buckets)
            + hash_bucket(n_buckets, floor_div(inner, n_buckets))
        ) % n_buckets
        signed = F.when(hash_bernoulli(inner, F.lit(1)), -F.col("v")).otherwise(
            F.col("v")
        )
        # Add a zero to bucket 0 so that every row-column pair appears in at least one tile product.
        with_zero = F.stack(F.lit(2), bucket, signed, F.expr("0L"), F.lit(0.0)).alias(
            inner, "v"
        )
        return (
            cells.select(outer, with_zero)
            .groupBy(outer, inner)
            .agg(F.sum("v").alias("v"))
        )

    operands = blocked.Operands.of(build_sketch(a, "i", "j"), build_sketch(b, "j", "i"))
    return blocked.dense_product(operands).withColumnRenamed("v", "est_v")


def _indexes_above_size(cells: Sized, index_col: str, size: int) -> Sized:
    """Return the rows (``i``) or columns (``j``) whose ``n_cells`` exceeds ``size``."""
    counts = cells.frame.groupBy(index_col).agg(F.count("*").alias("n_cells"))
    return stage(counts.where(F.col("n_cells") > size))


def _prefix_filter(segments: DataFrame, min_cosine: float) -> DataFrame:
    """Keep the column segments whose suffix norm ``rest`` is at least ``min_cosine``.

    ``rest`` is the norm of the normalised column from the segment's ``tier`` onwards. Each segment
    has its sum of squares as ``mass``, its maximum absolute value as ``peak`` and its L1 norm as
    ``total``. The result has ``peak``, ``total`` and the L2 norm ``length`` for the whole column.
    """
    suffix_norm = "sqrt(sum(mass) OVER (PARTITION BY j ORDER BY tier DESC))"
    column_norms = {
        "length": F.expr("sqrt(sum(mass) OVER (PARTITION BY j))"),
        "peak": F.expr("max(peak) OVER (PARTITION BY j)"),
        "total": F.expr("sum(total) OVER (PARTITION BY j)"),
    }
    return (
        segments.withColumns(column_norms)
        .withColumn("rest", F.try_divide(F.expr(suffix_norm), "length"))
        .where(is_finite("length") & (F.col("rest") >= min_cosine))
    )


def _build_inverted_index(cells: Sized, min_cosine: float, n_tasks: int) -> Sized:
    """Build an ``entry`` for each column and prefix row ``k``, flagging rows that are ``rare``.

    A short column's entries hold all its ``rows`` and ``values``. Long columns have nulls in those
    fields and are pre-aggregated by tier, so that no task has to hold an entire column.
    """
    frequent_rows = _indexes_above_size(cells, "i", _RARE_ROW_THRESHOLD)
    long_columns = _indexes_above_size(cells, "j", _SHORT_COLUMN_THRESHOLD)
    log_frequency = or_zero(F.floor(F.log2("n_cells")))
    tier = log_frequency * _TIERS_PER_OCTAVE + hash_bucket(_TIERS_PER_OCTAVE, "i")
    tiered = balanced_join(cells.frame, frequent_rows, ["i"], "left").select(
        F.col("i").alias("k"),
        "j",
        "v",
        tier.alias("tier"),
        F.isnull("n_cells").alias("rare"),
    )
    short_cells, long_cells = (
        balanced_join(tiered.dropna(subset=["j", "v"]), long_columns, ["j"], how)
        for how in ("anti", "semi")
    )
    short_segments = hash_repartition(short_cells, "j", tasks=n_tasks).selectExpr(
        "*",
        "v * v AS mass",
        "abs(v) AS peak",
        "abs(v) AS total",
        "collect_list(k) OVER (PARTITION BY j) AS rows",
        "collect_list(IF(k IS NULL, NULL, v)) OVER (PARTITION BY j) AS values",
    )
    long_segments = long_cells.groupBy("j", "tier").agg(
        F.expr("sum(v * v) AS mass"),
        F.expr("max(abs(v)) AS peak"),
        F.expr("sum(abs(v)) AS total"),
    )
    entries = _prefix_filter(short_segments, min_cosine).unionByName(
        balanced_join(
            long_cells, _prefix_filter(long_segments, min_cosine), ["j", "tier"]
        ),
        allowMissingColumns=True,
    )
    entry = "struct(j, length, peak, total, rest, rows, values) AS entry"
    return stage(entries.where("k IS NOT NULL").selectExpr("k", "rare", entry))


def _candidate_pairs(index: Sized, min_cosine: float, n_tasks: int) -> Sized:
    """Return pairs ``i < j`` that may reach ``min_cosine``, with their norm product as ``scale``.

    For two short columns, the dot product ``v`` is computed as the pair is generated, so that only
    matches are shuffled. ``v`` is null for pairs that include a long column.
    """
    rare_row_pairs = (
        hash_repartition(index.frame.where("rare").drop("rare"), "k", tasks=n_tasks)
        .groupBy("k")
        .agg(F.collect_list("entry").alias("entries"))
        .selectExpr("explode(entries) AS a", "entries")
        .selectExpr("a", "explode(entries) AS b")
    )
    frequent = stage(
        index.frame.where("NOT rare").selectExpr("k", "entry.j", "entry AS b")
    )
    frequent_row_pairs = product.join_terms(
        frequent.frame.selectExpr("j AS i", "k", "b AS a"), frequent
    )
    scale = F.expr("a.length * b.length")
    term = "a.values[array_position(a.rows, k) - 1] * b.values[array_position(b.rows, k) - 1]"
    dot = F.expr(
        f"aggregate(array_intersect(a.rows, b.rows), 0D, (v, k) -> v + {term}) AS v"
    )
    return stage(
        rare_row_pairs.unionByName(frequent_row_pairs.select("a", "b"))
        .where(F.expr("a.j < b.j") & (F.expr("a.rest * b.rest") >= min_cosine))
        .where(
            F.expr("least(a.peak * b.total, b.peak * a.total)") >= min_cosine * scale
        )
        .select(
            with_pushdown_barrier(
                F.expr("a.j AS i"), F.expr("b.j AS j"), scale.alias("scale"), dot
            )
        )
        .where(F.isnull("v") | (F.try_divide("v", "scale") >= min_cosine))
        .groupBy("i", "j")
        .agg(F.max("v").alias("v"), F.max("scale").alias("scale"))
    )


def similar_columns(cells: DataFrame, threshold: float) -> DataFrame:
    """Return all column pairs ``i < j`` whose ``cosine`` is at least a positive ``threshold``.

    Uses the exact prefix filter of Bayardo, Ma and Srikant (2007) with a Cauchy-Schwarz bound. Rows
    are ordered by increasing frequency. The product of two columns' suffix norms from their first
    shared row bounds their cosine, so each column is indexed only under its rarest rows, until its
    suffix norm falls below the threshold. One column's maximum absolute value times the other's L1
    norm gives a second bound. The remaining candidates are then evaluated exactly: from the index
    if both columns are short, and by a masked product otherwise.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], not {threshold}")
    min_cosine = threshold * (1 - 1e-9)
    staged = stage(cells)
    task_bytes = get_setting(cells.sparkSession, TASK_BYTES)
    n_tasks = max(
        estimate_task_count(staged.frame), math.ceil(staged.size_bytes / task_bytes)
    )
    pairs = _candidate_pairs(
        _build_inverted_index(staged, min_cosine, n_tasks), min_cosine, n_tasks
    )
    mask = pairs.frame.where("v IS NULL").selectExpr("i", "j", "scale AS v")
    masked = product.multiply_masked(staged.select(*TRANSPOSE_EXPRS), staged, mask)
    return (
        pairs.frame.where("v IS NOT NULL")
        .unionByName(masked.selectExpr("i", "j", "v", "mask_v AS scale"))
        .selectExpr("i", "j", "try_divide(v, scale) AS v")
        .where(F.col("v") >= min_cosine)
        .selectExpr("i", "j", "least(v, 1D) AS cosine")
    )
