"""Find highly correlated pairs with locality-sensitive hashing (LSH) instead of testing all pairs.

Series are hashed with random hyperplanes (Charikar, 2002). The probability that two series fall on
the same side of a plane increases with their correlation. Pairs whose signatures collide on a
whole band of planes become candidates, and only those are evaluated.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_bucket
from ticklab.operators import tiles
from ticklab.operators.covariance import ReturnGrid
from ticklab.operators.pairs import PAIR_KEY
from ticklab.operators.series import pack_segments, with_segment
from ticklab.operators.skew import balanced_join, hash_repartition
from ticklab.storage.scratch import Sized, stage

_SPAN = 1 << 9
_BLOCK_SIZE = 512
_PAIR_BATCH_SIZE = 4096
_PRODUCT_SCHEMA = "sec1 string, sec2 string, product double"

# With this many planes per band, uncorrelated series collide with probability 1/4,096.
_MIN_BITS = 12


def _project_segments(
    batches: Iterator[pd.DataFrame], n_planes: int, span: int
) -> Iterator[pd.DataFrame]:
    """Compute partial projections, seeding by segment so that all tasks use the same planes."""
    for batch in batches:
        for segment, pdf in batch.groupby("segment"):
            planes = np.random.default_rng(int(segment) % 2**64).standard_normal(
                (span, n_planes)
            )
            partials = [
                r @ planes[idx % span] for idx, r in zip(pdf["buckets"], pdf["values"])
            ]
            yield pd.DataFrame({"symbol": pdf["symbol"], "parts": partials})


def _projections(packed_df: DataFrame, n_planes: int, span: int) -> DataFrame:
    """Compute the ``projection`` of each symbol's full series onto the normal of each ``plane``."""
    project = partial(_project_segments, n_planes=n_planes, span=span)
    return (
        packed_df.sortWithinPartitions("segment")
        .mapInPandas(project, "symbol string, parts array<double>")
        .select("symbol", F.posexplode("parts").alias("plane", "part"))
        .groupBy("symbol", "plane")
        .agg(F.sum("part").alias("projection"))
    )


def _lsh_signatures(
    grid: ReturnGrid, packed_df: DataFrame, bands: int, bits: int, span: int
) -> DataFrame:
    """Assign each symbol one ``peer_group`` (LSH bucket) per band from its projection signs."""
    n_planes = bands * bits
    # Projection is linear, so centre it by subtracting mean * the projection of an all-ones series.
    intervals = grid.returns.frame.select(
        F.lit("").alias("symbol"), "bucket"
    ).distinct()
    ones = pack_segments(with_segment(intervals, span), ["symbol"], F.lit(1.0))
    ones_proj = _projections(ones, n_planes, span).selectExpr(
        "plane", "projection AS of_ones"
    )
    symbol_proj = balanced_join(
        _projections(packed_df, n_planes, span), Sized(ones_proj, n_planes), ["plane"]
    )

    plane = F.col("plane")
    sign_bit = F.expr("bigint(projection > mean * of_ones)")
    return (
        balanced_join(symbol_proj, grid.symbols.where("varies"), ["symbol"])
        .groupBy("symbol", F.floor(plane / bits).alias("band"))
        .agg(F.sum(F.call_function("shiftleft", sign_bit, plane % bits)).alias("sides"))
        .select(
            (F.shiftleft("band", bits) + F.col("sides")).alias("peer_group"), "symbol"
        )
    )


def _tile_products(table: pa.Table, span: int) -> pa.Table:
    """Compute each series' dot products with its ``partners`` in the same tile and segment."""
    buckets = table["buckets"].combine_chunks()
    partners = table["partners"].combine_chunks()
    series = np.zeros((table.num_rows, span))
    indices = (
        buckets.value_parent_indices().to_numpy(),
        buckets.flatten().to_numpy() % span,
    )
    series[indices] = table["values"].combine_chunks().flatten().to_numpy()
    partner_idx = pc.index_in(partners.flatten(), table["symbol"])
    first = partners.value_parent_indices().filter(partner_idx.is_valid()).to_numpy()
    second = partner_idx.drop_null().to_numpy()
    products = np.empty(len(first))
    for start in range(0, len(first), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i", series[first[batch]], series[second[batch]]
        )
    symbols = table["symbol"]
    return pa.table(
        [symbols.take(first), symbols.take(second), products], [*PAIR_KEY, "product"]
    )


def _candidate_dot_products(
    candidates: DataFrame, packed: Sized, n_symbols: int, span: int
) -> DataFrame:
    """Compute the dot ``product`` of each candidate pair's returns; zero if they share no segment.

    A series is replicated once per tile in which it has candidates, not once per candidate.
    """
    n_blocks = n_symbols // _BLOCK_SIZE + 1
    tile = F.sort_array(
        F.array(*(hash_bucket(n_blocks, side) for side in PAIR_KEY))
    ).alias("tile")
    partners_df = (
        candidates.select(
            tile, F.expr("stack(2, sec1, sec2, sec2, NULL) AS (symbol, partner)")
        )
        .groupBy("tile", "symbol")
        .agg(F.collect_list("partner").alias("partners"))
    )
    return (
        hash_repartition(
            balanced_join(partners_df, packed, ["symbol"]), "tile", "segment"
        )
        .groupBy("tile", "segment")
        .applyInArrow(lambda table: _tile_products(table, span), _PRODUCT_SCHEMA)
        .unionByName(candidates.withColumn("product", F.lit(0.0)))
        .groupBy(*PAIR_KEY)
        .agg(F.sum("product").alias("product"))
    )


def evaluate_candidates(
    grid: ReturnGrid, threshold: float, miss_rate: float = 0.02, span: int = _SPAN
) -> DataFrame:
    """Return the pairs that collide in any band, with their exact ``correlation`` over the grid.

    ``miss_rate`` is the false negative rate at the threshold; it is lower for stronger pairs.
    Bits per band grow with the symbol count, keeping random collisions proportional to that count.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must be between 0 and 1, not {threshold}")
    bits = max(_MIN_BITS, grid.symbols.rows.bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))

    packed = stage(
        pack_segments(
            with_segment(grid.returns.frame.where("r <> 0"), span), ["symbol"], "r"
        )
    )
    signatures = stage(_lsh_signatures(grid, packed.frame, bands, bits, span)).frame
    colliding_pairs = tiles.symbol_pairs(tiles.with_group_sizes(signatures))
    candidates = stage(colliding_pairs.select(*PAIR_KEY).distinct())
    return grid.centred(
        _candidate_dot_products(candidates.frame, packed, grid.symbols.rows, span)
    )


def screen_correlated(
    grid: ReturnGrid, threshold: float, **options: float
) -> DataFrame:
    """Filter ``evaluate_candidates`` to pairs whose ``correlation`` is at least ``threshold``."""
    return (
        evaluate_candidates(grid, threshold, **options)
        .where(F.col("correlation") >= threshold - 1e-9)
        .selectExpr(*PAIR_KEY, "least(correlation, 1D) AS correlation")
    )
