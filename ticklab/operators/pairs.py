"""Per-interval series for an explicit list of symbol pairs (``sec1``, ``sec2``).

Each close is replicated once per pair containing its symbol, so these operators suit symbols that
appear in few pairs. For large groups, ``correlation`` computes the summaries without materialising
the paired series.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ticklab.functions.columns import explode_literals
from ticklab.functions.numeric import floor_div, pearson, relative_change
from ticklab.operators.candles import validate_widths
from ticklab.operators.moments import SIDES
from ticklab.operators.series import SEGMENT_SPAN, with_lookback, with_segment
from ticklab.operators.skew import balanced_join
from ticklab.sources.tables import from_records
from ticklab.storage.scratch import Sized, ensure_sized

PAIR_KEY = ("sec1", "sec2")


def pairs_from_symbols(spark: SparkSession, symbols: Sequence[str]) -> Sized:
    """Build all distinct pairs from a short, user-supplied list of symbols."""
    return from_records(
        spark, combinations(sorted(set(symbols)), 2), "sec1 string, sec2 string"
    )


def with_pairs(df: DataFrame, pairs: DataFrame | Sized) -> DataFrame:
    """Join each row to every pair containing its ``symbol``, also matching on common columns."""
    pairs = ensure_sized(pairs)
    common_cols = [name for name in pairs.frame.columns if name in df.columns]
    exploded = pairs.frame.select(
        *PAIR_KEY, *common_cols, F.explode(F.array(*PAIR_KEY)).alias("symbol")
    )
    # Scale the size estimate: each symbol of a pair appears three times after the explode.
    return balanced_join(df, pairs.repeated(exploded, 3), ["symbol", *common_cols])


def align(closes: DataFrame, pairs: DataFrame | Sized, how: str = "inner") -> DataFrame:
    """Align each pair's closes by interval as ``close1`` and ``close2``.

    ``inner`` keeps intervals present for both symbols; ``full`` keeps those present for either.
    All columns of ``closes`` except ``symbol`` and ``close`` identify the interval.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    interval_cols = [name for name in closes.columns if name not in ("symbol", "close")]
    aligned = (
        with_pairs(closes, pairs)
        .groupBy(*PAIR_KEY, *interval_cols)
        .agg(
            F.expr("max(close) FILTER (WHERE symbol = sec1) AS close1"),
            F.expr("max(close) FILTER (WHERE symbol = sec2) AS close2"),
        )
    )
    return aligned.dropna(subset=["close1", "close2"]) if how == "inner" else aligned


def align_widths(
    closes: DataFrame,
    pairs: DataFrame | Sized,
    base_width_ms: int,
    widths_ms: Sequence[int],
) -> DataFrame:
    """Compute an inner ``align`` for each ``width``, shuffling only the base-width closes.

    A pair's closes are merged in time order and both sides are forward-filled, so the last row of
    a wider interval holds both of its closes. Each window partition spans the least common
    multiple of the widths, so choose widths that divide an hour or a day.
    """
    factors = [
        width // base_width_ms for width in validate_widths(widths_ms, base_width_ms)
    ]
    window = Window.partitionBy("segment", *PAIR_KEY).orderBy("bucket")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_cols = {"next_bucket": F.lead("bucket").over(window)}
    for side in SIDES:
        for name in ("bucket", "close"):
            side_value = F.when(F.col("symbol") == F.col(f"sec{side}"), F.col(name))
            window_cols[f"{name}{side}"] = F.last(side_value, ignorenulls=True).over(
                running_window
            )
    return (
        with_pairs(with_segment(closes, math.lcm(*factors)), pairs)
        .withColumns(window_cols)
        .withColumn("factor", explode_literals(factors))
        .withColumn("first_bucket", F.expr("bucket - pmod(bucket, factor)"))
        .where("bucket1 >= first_bucket AND bucket2 >= first_bucket")
        .where("next_bucket IS NULL OR next_bucket >= first_bucket + factor")
        .select(
            *PAIR_KEY,
            (F.col("factor") * base_width_ms).alias("width"),
            floor_div("bucket", F.col("factor")).alias("bucket"),
            "close1",
            "close2",
        )
    )


def _with_returns(aligned: DataFrame, series: WindowSpec) -> DataFrame:
    """Add ``previous_bucket`` and each side's previous close and return."""
    lag_cols = {f"previous{side}": F.lag(f"close{side}").over(series) for side in SIDES}
    lag_cols["previous_bucket"] = F.lag("bucket").over(series)
    return aligned.withColumns(lag_cols).withColumns(
        {
            f"return{side}": relative_change(f"close{side}", f"previous{side}")
            for side in SIDES
        }
    )


def paired_returns(aligned: DataFrame, span: int = SEGMENT_SPAN) -> DataFrame:
    """Compute ``return1`` and ``return2`` between each pair's consecutive shared buckets."""
    return (
        with_lookback(aligned, PAIR_KEY, 1, _with_returns, span=span)
        .where("previous_bucket IS NOT NULL")
        .select(*PAIR_KEY, "bucket", "previous_bucket", "return1", "return2")
    )


def rolling_correlation(
    aligned: DataFrame, window_size: int, span: int = SEGMENT_SPAN
) -> DataFrame:
    """Compute each pair's rolling ``correlation`` over full windows of ``window_size`` returns."""

    def add_correlation(df: DataFrame, series: WindowSpec) -> DataFrame:
        rolling_window = series.rowsBetween(1 - window_size, 0)
        x, y = F.col("return1"), F.col("return2")
        is_defined = F.count(x * y).over(rolling_window) == window_size
        for side in (x, y):
            is_defined &= F.min(side).over(rolling_window) < F.max(side).over(
                rolling_window
            )
        second_moments = (F.covar_pop(x, y), F.var_pop(x), F.var_pop(y))
        corr = pearson(*(moment.over(rolling_window) for moment in second_moments))
        return _with_returns(df, series).withColumns(
            {
                "correlation": F.when(is_defined, corr),
                "first_bucket": F.lag("bucket", window_size).over(series),
            }
        )

    rolling_df = with_lookback(
        aligned, PAIR_KEY, window_size, add_correlation, span=span
    )
    return rolling_df.where("first_bucket IS NOT NULL").select(
        *PAIR_KEY, "bucket", "correlation"
    )


def _summary_of_side(side: int, n_returns: Column) -> list[Column]:
    return_col = F.col(f"return{side}")
    close_col = F.col(f"close{side}")
    return [
        F.avg(return_col).alias(f"mean{side}"),
        (F.var_pop(return_col) * n_returns).alias(f"squares{side}"),
        F.min(return_col).alias(f"least{side}"),
        F.max(return_col).alias(f"greatest{side}"),
        F.min_by(close_col, "bucket").alias(f"first{side}"),
        F.max_by(close_col, "bucket").alias(f"last{side}"),
    ]


def summarise(aligned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute a summary (see ``moments``) for each pair and ``by`` group.

    ``by`` must include a column that bounds the group size, such as a segment or a date.
    """
    keys = [*PAIR_KEY, *by]
    n_returns = F.count("previous_bucket")
    returns_df = _with_returns(aligned, Window.partitionBy(*keys).orderBy("bucket"))
    return returns_df.groupBy(*keys).agg(
        n_returns.alias("n_returns"),
        F.count("*").alias("n_shared"),
        (F.covar_pop("return1", "return2") * n_returns).alias("products"),
        F.expr("count_if(previous1 = 0 OR previous2 = 0) > 0 AS hit_zero"),
        *(column for side in SIDES for column in _summary_of_side(side, n_returns)),
    )
