"""Order-dependent operations on series that are too long for one task.

A window partitioned only by symbol would shuffle its entire history to a single task. These
operators split each series into *segments* of bounded length, process them in parallel and
propagate only a small summary of each segment to later ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklab.functions.columns import ColumnOrName, as_column
from ticklab.functions.numeric import floor_div, or_zero
from ticklab.operators.skew import hash_repartition
from ticklab.storage.scratch import stage

SEGMENT_SPAN = 1 << 16
"""Number of consecutive positions, such as buckets or line numbers, per segment."""


def _preceding_rows_window(keys: Sequence[str], *order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_segment(
    df: DataFrame, span: int = SEGMENT_SPAN, order: str = "bucket"
) -> DataFrame:
    """Add a ``segment`` column by floor-dividing ``order`` by ``span``."""
    return df.withColumn("segment", floor_div(order, span))


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    order: str = "bucket",
    span: int = SEGMENT_SPAN,
) -> DataFrame:
    """Apply ``transform`` to add window columns that read at most ``lookback`` preceding rows.

    ``order`` is an integer column that is unique within ``keys``. ``transform`` receives the
    DataFrame and the ordered window to use. Each segment is padded with the ``lookback`` rows
    before it, regardless of gaps, so the result matches a single window over the whole series.
    """
    row = F.struct(order, *(name for name in df.columns if name not in (*keys, order)))
    segmented = with_segment(df, span, order)

    def take_latest(candidates: Column) -> Column:
        return F.slice(F.sort_array(candidates, asc=False), 1, lookback)

    tail = F.array(F.max(row)) if lookback == 1 else take_latest(F.collect_list(row))
    lookback_window = (
        Window.partitionBy(*keys).orderBy("segment").rowsBetween(-lookback, -1)
    )
    overlap = (
        segmented.groupBy(*keys, "segment")
        .agg(tail.alias("tail"))
        .withColumn("tails", F.collect_list("tail").over(lookback_window))
        .select(
            *keys,
            "segment",
            F.inline(take_latest(F.flatten("tails"))),
            F.expr("true AS borrowed"),
        )
    )
    padded = hash_repartition(
        segmented.unionByName(overlap, allowMissingColumns=True), *keys, "segment"
    )
    transformed = transform(padded, Window.partitionBy(*keys, "segment").orderBy(order))
    return transformed.where("borrowed IS NULL").drop("segment", "borrowed")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str = "bucket",
    span: int = SEGMENT_SPAN,
) -> DataFrame:
    """Add ``previous_<column>``, lagged by one row and null in the first row of each series."""

    def add_lag_columns(padded: DataFrame, window: WindowSpec) -> DataFrame:
        lag_cols = {f"previous_{name}": F.lag(name).over(window) for name in columns}
        return padded.withColumns(lag_cols)

    return with_lookback(df, keys, 1, add_lag_columns, order, span)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    span: int = SEGMENT_SPAN,
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the series, if any."""
    segmented = with_segment(df, span, order)
    segment_keys = [*keys, "segment"]
    preceding_window = _preceding_rows_window(keys, "segment")
    running_window = Window.partitionBy(*segment_keys).orderBy(order)

    last_values = segmented.groupBy(*segment_keys).agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(order))).alias(name)
            for name in columns
        )
    )
    # Carry earlier values into each segment as a seed row, whose null position sorts first.
    seed_rows = last_values.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in columns
        }
    )
    return (
        segmented.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in columns
            }
        )
        .where(F.isnotnull(order))
        .drop("segment")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over each series' preceding rows; ``order`` must be unique.

    Range partitioning gives evenly sized partitions even when rows are skewed in time. Its
    boundaries are sampled, so the partitions are materialised before they are read twice.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    staged = stage(partitioned.withColumn("slice", F.spark_partition_id())).frame
    slice_keys = [*keys, "slice"]
    slice_offset = F.sum("total").over(_preceding_rows_window(keys, "slice"))
    offsets = (
        staged.groupBy(*slice_keys)
        .agg(F.sum(amount).alias("total"))
        .select(*slice_keys, slice_offset.alias("slice_offset"))
    )
    local_sum = F.sum(amount).over(_preceding_rows_window(slice_keys, *order))
    prefix_sum = or_zero("slice_offset") + or_zero(local_sum)
    return staged.join(offsets, slice_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def pack_segments(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Collect time-ordered ``buckets`` and ``values`` arrays per ``keys`` and ``segment``.

    A series has one row per bucket, so the array length is bounded by the segment span.
    """
    point = F.struct("bucket", as_column(value).alias("value"))
    return (
        hash_repartition(df, *keys, "segment")
        .groupBy(*keys, "segment")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .selectExpr(
            *keys, "segment", "points.bucket AS buckets", "points.value AS values"
        )
    )


def with_recurrence_seeds(
    packed_df: DataFrame, keys: Sequence[str], decays: Sequence[float]
) -> DataFrame:
    """Add each packed segment's initial state for the recurrence ``state = decay * state + value``.

    The recurrence is linear, so a segment's effect depends only on its length and its final state
    when started at zero. Each segment gets ``seeds`` (one per decay, for a series that starts at
    zero) and ``n_before``, plus the series-level ``first_value``, ``n_values`` and ``sum_values``.
    """
    packed_df = stage(packed_df).frame
    factors = F.lit([float(decay) for decay in decays])
    zero = F.lit(0.0)

    def compute_end_state(decay: Column) -> Column:
        return F.aggregate("values", zero, lambda state, value: decay * state + value)

    def advance_states(states: Column, step: Column) -> Column:
        decayed = F.zip_with(
            factors, states, lambda decay, state: decay ** step["n"] * state
        )
        return F.zip_with(decayed, step["ends"], lambda state, end: state + end)

    segment_keys = [*keys, "segment"]
    end_states = F.transform(factors, compute_end_state)
    summaries = hash_repartition(packed_df, *segment_keys).select(
        *segment_keys,
        F.struct(F.size("values").alias("n"), end_states.alias("ends")).alias("step"),
        F.get("values", 0).alias("head"),
        compute_end_state(F.lit(1.0)).alias("total"),
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = _preceding_rows_window(keys, "segment")
    seeds = (
        summaries.select(
            *segment_keys,
            F.collect_list("step").over(preceding_window).alias("steps"),
            or_zero(F.sum("step.n").over(preceding_window)).alias("n_before"),
            F.min_by("head", "segment").over(key_window).alias("first_value"),
            F.sum("step.n").over(key_window).alias("n_values"),
            F.sum("total").over(key_window).alias("sum_values"),
        )
        .withColumn(
            "seeds",
            F.aggregate("steps", F.array_repeat(zero, len(decays)), advance_states),
        )
        .drop("steps")
    )
    return hash_repartition(packed_df, *segment_keys).join(
        seeds.hint("merge"), segment_keys
    )
