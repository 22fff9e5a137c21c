"""Pairwise return correlations within groups of symbols, up to the whole market.

A pair's returns are measured between consecutive intervals that both symbols have, so they differ
from pair to pair and cannot be precomputed per symbol. Tiles of symbols are aligned in memory, one
time segment each, and only a summary per pair and segment is shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklab.functions.columns import explode_literals
from ticklab.functions.numeric import floor_div, or_zero, relative_change
from ticklab.operators import moments, pairs, tiles
from ticklab.operators.candles import session_window
from ticklab.operators.pairs import PAIR_KEY
from ticklab.operators.series import SEGMENT_SPAN, pack_segments, with_segment
from ticklab.storage.scratch import stage

# Pairs are aligned in batches of about this many intervals, which keeps the arrays in CPU cache.
_BATCH_CELLS = 1 << 17

_RANK_DECIMALS = 9


def _iter_aligned_values(
    tile: tiles.Tile, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per batch, both sides' flattened values where neither is NaN, and counts per pair."""
    batch_size = max(1, _BATCH_CELLS // max(1, left.shape[1]))
    for start in range(0, max(1, len(tile.first)), batch_size):
        x = left[tile.first[start : start + batch_size]]
        y = right[tile.second[start : start + batch_size]]
        both_present = ~(np.isnan(x) | np.isnan(y))
        yield x[both_present], y[both_present], both_present.sum(axis=1)


def _concat_batches(batches: Sequence[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def _summarise_closes(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    has_values = counts > 0
    end_offsets = np.cumsum(counts)
    first_indices = (end_offsets - counts)[has_values]
    last_indices = end_offsets[has_values] - 1
    has_next = np.ones(len(x), dtype=bool)
    has_next[last_indices] = False
    prev_indices = np.flatnonzero(has_next)

    summary = {"n_shared": counts, "hit_zero": np.zeros(len(counts), dtype=bool)}
    returns = []
    for side, closes in zip(moments.SIDES, (x, y)):
        prev_closes = closes[prev_indices]
        is_zero = prev_closes == 0
        summary["hit_zero"][
            np.searchsorted(end_offsets, prev_indices[is_zero], side="right")
        ] = True
        prev_closes[is_zero] = np.nan
        returns.append((closes[prev_indices + 1] - prev_closes) / prev_closes)
        for name, indices in (
            (f"first{side}", first_indices),
            (f"last{side}", last_indices),
        ):
            summary[name] = np.full(len(counts), np.nan)
            summary[name][has_values] = closes[indices]
    return summary | moments.moments_of_runs(*returns, np.maximum(counts - 1, 0))


def _close_kernel(
    tile: tiles.Tile, shifts: Sequence[int], span: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    in_segment = tile.buckets // span == tile.segment
    left = tile.values[:, in_segment]
    batches = []
    for shift in shifts:
        target_buckets = tile.buckets[in_segment] + shift
        indices = np.minimum(
            np.searchsorted(tile.buckets, target_buckets), len(tile.buckets) - 1
        )
        right = np.where(
            tile.buckets[indices] == target_buckets, tile.values[:, indices], np.nan
        )
        for x, y, counts in _iter_aligned_values(
            tile, np.ascontiguousarray(left), np.ascontiguousarray(right)
        ):
            batches.append(
                _summarise_closes(x, y, counts) | {"shift": np.full(len(counts), shift)}
            )
    results = _concat_batches(batches)
    output_indices = np.flatnonzero((results["n_shared"] > 0) | (tile.segment is None))
    pair_indices = np.tile(np.arange(len(tile.first)), len(shifts))
    return pair_indices[output_indices], {
        name: column[output_indices] for name, column in results.items()
    }


def _return_kernel(tile: tiles.Tile) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    batches = _iter_aligned_values(tile, tile.values, tile.values)
    results = _concat_batches([moments.moments_of_runs(*batch) for batch in batches])
    results["hit_zero"] = np.zeros(len(tile.first), dtype=bool)
    output_indices = np.flatnonzero(results["n_returns"])
    return output_indices, {
        name: column[output_indices] for name, column in results.items()
    }


def _spread_kernel(tile: tiles.Tile) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    batches = []
    for x, y, counts in _iter_aligned_values(tile, tile.values, tile.values):
        spreads = np.log(x / y)
        spread_moments = moments.moments_of_runs(spreads, spreads, counts)
        spread_columns = {
            "own_mean": spread_moments["mean1"],
            "own_squares": spread_moments["squares1"],
        }
        batches.append(_summarise_closes(x, y, counts) | spread_columns)
    results = _concat_batches(batches)
    output_indices = np.flatnonzero(results["n_shared"])
    return output_indices, {
        name: column[output_indices] for name, column in results.items()
    }


def spread_summaries(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Summarise packed, positive closes per pair and shared segment (see ``moments``).

    ``own_mean`` and ``own_squares`` are the mean and centred sum of squares of the log price ratio.
    """
    result_schema = f"{moments.SUMMARY_SCHEMA}, own_mean double, own_squares double"
    return tiles.map_tiles(
        segments.join(members, "symbol"), _spread_kernel, result_schema
    )


def segment_summaries(
    closes: DataFrame,
    members: DataFrame | None = None,
    shifts: Sequence[int] = (0,),
    required_symbols: DataFrame | None = None,
    span: int = SEGMENT_SPAN,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Summarise closes per pair, ``shift`` and ``segment`` of ``span`` buckets (see ``moments``).

    ``closes`` has ``symbol``, ``bucket`` and ``close``; any other column, such as ``width``, is a
    grouping key. A shift aligns ``sec1`` with ``sec2`` that many buckets later. Without
    ``members``, all symbols with a close form one group and every pair gets a row. With it,
    unmatched pairs appear only for the symbols (and widths) in ``required_symbols``.
    """
    by = [name for name in closes.columns if name not in ("symbol", "bucket", "close")]
    shifts = sorted(set(shifts))
    # Replicate a close near a segment boundary into the segments of the closes it is aligned with.
    target_segments = F.array(
        *(floor_div(F.col("bucket") - shift, span) for shift in {0, *shifts})
    )
    replicated = closes.withColumn(
        "segment", F.explode(F.array_distinct(target_segments))
    )
    segments = pack_segments(replicated, [*by, "symbol"], "close")
    if members is None:
        staged = stage(segments, n_symbols=F.approx_count_distinct("symbol", 0.1))
        segments = tiles.with_placeholder_series(
            staged.frame, staged.frame.select(*by, "symbol").distinct()
        )
        segments = tiles.as_one_group(segments, staged.facts["n_symbols"])
    else:
        segments = (
            segments
            if required_symbols is None
            else tiles.with_placeholder_series(segments, required_symbols)
        )
        segments = segments.join(members, "symbol")
    kernel = partial(_close_kernel, shifts=shifts, span=span)
    result_schema = f"shift int, {moments.SUMMARY_SCHEMA}"
    return tiles.map_tiles(segments, kernel, result_schema, by, block_size)


def correlations(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge segment summaries into ``correlation`` and ``n_returns`` per pair and ``by``."""
    keys = [*PAIR_KEY, *by]
    return moments.merge_summaries(summaries, keys).select(
        *keys, moments.correlation(), "n_returns"
    )


def aligned_correlations(aligned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``correlations`` from aligned closes, omitting pairs with no shared interval."""
    return correlations(pairs.summarise(with_segment(aligned), [*by, "segment"]), by)


def filter_reliable(pair_correlations: DataFrame, min_returns: int) -> DataFrame:
    """Keep non-null correlations computed from at least ``min_returns`` returns."""
    return pair_correlations.where(
        (F.col("n_returns") >= min_returns) & F.isnotnull("correlation")
    )


def rounded_correlation() -> Column:
    """Round the correlation so that rankings do not depend on floating-point summation order."""
    return F.round("correlation", _RANK_DECIMALS)


def strongest_shifts(lagged_correlations: DataFrame) -> DataFrame:
    """Return each pair's shift with the highest absolute correlation, and the leading symbol.

    Ties go to the smaller absolute shift and then to the positive one.
    """
    rank_key = F.struct(F.abs(rounded_correlation()), -F.abs("shift"), "shift")
    return (
        lagged_correlations.groupBy(*PAIR_KEY)
        .agg(
            F.max_by(F.struct("shift", "correlation", "n_returns"), rank_key).alias(
                "best"
            )
        )
        .select(*PAIR_KEY, "best.*")
        .withColumn(
            "leader",
            F.expr("CASE WHEN shift > 0 THEN sec1 WHEN shift < 0 THEN sec2 END"),
        )
    )


def top_peers(pair_correlations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` peers with the highest correlation for each symbol.

    Spark applies the limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy("symbol").orderBy(
        rounded_correlation().desc(), "peer"
    )
    return (
        pair_correlations.selectExpr(
            "*", "stack(2, sec1, sec2, sec2, sec1) AS (symbol, peer)"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("symbol", "place", "peer", "correlation", "n_returns")
    )


def profile_by_width(
    pair_correlations: DataFrame, widths_ms: Sequence[int]
) -> DataFrame:
    """Compute the count, mean and range of the non-null pair correlations at each width."""
    one_row = pair_correlations.sparkSession.range(1, numPartitions=1)
    all_widths = one_row.select(explode_literals(widths_ms).alias("width"))
    return (
        pair_correlations.unionByName(all_widths, allowMissingColumns=True)
        .groupBy("width")
        .agg(
            F.count("correlation").alias("n_pairs"),
            or_zero(F.sum("n_returns")).alias("n_returns"),
            F.avg("correlation").alias("mean_correlation"),
            F.min("correlation").alias("min_correlation"),
            F.max("correlation").alias("max_correlation"),
        )
    )


def previous_tick_correlations(
    filled_bars: DataFrame, members: DataFrame, span: int = SEGMENT_SPAN
) -> DataFrame:
    """Compute correlations of intraday returns from forward-filled candles.

    A return counts for a pair if both symbols have a nonzero previous close on the same day.
    """
    returns = (
        filled_bars.withColumn("previous", F.lag("close").over(session_window()))
        .select("symbol", "bucket", relative_change("close", "previous").alias("r"))
        .where("r IS NOT NULL")
    )
    segments = pack_segments(with_segment(returns, span), ["symbol"], "r")
    partial_moments = tiles.map_tiles(
        segments.join(members, "symbol"), _return_kernel, moments.MOMENTS_SCHEMA
    )
    return moments.pool_moments(partial_moments, PAIR_KEY).select(
        *PAIR_KEY, moments.correlation(), "n_returns"
    )
