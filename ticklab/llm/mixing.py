"""Mix sources according to target weights, with a cap on the epochs per source.

Each source contributes a number of full epochs plus one partial epoch. The partial epoch is a prefix
of a seeded random ordering of its documents, cut off where the cumulative size is closest to the
target. The cutoff is located by stratum first, which avoids sorting an entire source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklab.llm.frames import materialize, unpack_row, sanitized_text, pack_row
from ticklab.llm.words import WORD_PATTERN
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Sized

_DRAW_BITS = 62
_STRATUM_SHIFT = _DRAW_BITS - 12


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("bigint")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, given its ``weight`` and ``source_size``.

    The budget is allocated in proportion to weight. Allocations are capped at ``max_epochs`` times
    the source size, and the excess is redistributed until none exceeds its cap. If every source is
    capped, the remaining budget is unused.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, previous_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - (capped_total or 0.0)) / uncapped_weight)
        previous_n_capped = n_capped


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _preceding_size_sum(order_col: str) -> Column:
    window = (
        Window.partitionBy("key")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _find_cutoff_draws(
    draws: DataFrame, strata: DataFrame, targets: Sized
) -> DataFrame:
    """Return each source's largest draw included in the partial epoch that covers its ``remainder``."""
    boundary_strata = (
        strata.withColumn("before", _preceding_size_sum("stratum"))
        .join(targets.frame, "key")
        .where("before <= remainder AND remainder < before + size")
        .selectExpr("key", "stratum", "remainder - before AS wanted")
    )
    boundary_draws = balanced_join(
        draws, targets.narrowed(boundary_strata), ["key", "stratum"]
    )
    selected_draw = F.when(
        F.col("before") + F.col("size") / 2 < F.col("wanted"), F.col("draw")
    )
    fallback_cutoff = F.shiftleft("stratum", _STRATUM_SHIFT) - 1
    return (
        boundary_draws.groupBy("key", "stratum", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", _preceding_size_sum("draw"))
        .groupBy("key")
        .agg(F.max(F.coalesce(selected_draw, fallback_cutoff)).alias("last_draw"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document for a budget of ``budget_share`` times the total size.

    ``weights`` has ``source`` and ``weight`` columns. Weights for the same source are summed, and a
    missing, null or negative weight counts as zero. Also adds the document's ``size``, its source's
    ``source_size`` and ``target``, and ``taken`` (size times copies). No document has more than
    ``max_epochs`` copies, and a source deviates from its target by at most half of one document.

    A null source is treated as a regular source. A null or negative size counts as zero, and such a
    document gets no copies. Duplicate rows count separately but are sampled together, as one
    document. Null ids are allowed, existing output columns are overwritten, and empty input gives an
    empty result. The result depends only on the rows and the seed, not on row order or partitioning.
    """
    if budget_share < 0 or max_epochs < 1 or max_epochs % 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs be 1, 2, 3, ..."
        )
    packed_docs = pack_row(
        docs,
        key=_source_join_key(),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        ),
    )
    doc_sizes = materialize(packed_docs.drop("row"), total=F.sum("size"))
    draws = doc_sizes.frame.withColumn("stratum", F.shiftright("draw", _STRATUM_SHIFT))
    strata = materialize(
        draws.groupBy("key", "stratum").agg(F.sum("size").alias("size"))
    ).frame

    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    source_weights = weights.groupBy(_source_join_key().alias("key")).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = strata.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )
    targets = (
        water_fill(
            sources.frame, budget_share * (doc_sizes.facts["total"] or 0), max_epochs
        )
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", F.expr("target - epochs * source_size"))
    )
    cutoff_draws = _find_cutoff_draws(draws, strata, sources.narrowed(targets))
    mix_plan = balanced_join(
        packed_docs, materialize(targets.join(cutoff_draws, "key", "left")), ["key"]
    )

    copies = F.expr("if(size > 0, epochs + if(draw <= last_draw, 1, 0), 0)")
    sampled_size = (copies * F.col("size")).alias("taken")
    return unpack_row(
        mix_plan, "size", "source_size", "target", sampled_size, copies.alias("copies")
    )


def repeat(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a 1-based ``epoch``."""
    return mix_plan.where("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )
