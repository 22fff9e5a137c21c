"""Partition pairwise symbol computations into tiles of bounded size.

*Members* are rows with a ``symbol``, its ``peer_group`` and an approximate ``group_size``; symbols
are paired within their group. Each group is hashed into blocks of about ``block_size`` symbols,
and a *tile* is a pair of blocks. Every symbol pair belongs to exactly one tile, so a large group
is never processed by a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklab.functions.columns import explode_range, explode_literals
from ticklab.functions.hashing import hash_bucket
from ticklab.operators.skew import input_bytes, hash_repartition

BLOCK_SIZE = 32

# A securities table up to this size is grouped and paired in one task, without any shuffle.
_SHORT_LIST_BYTES = 16 << 10


def with_group_sizes(df: DataFrame) -> DataFrame:
    """Add ``group_size`` to a DataFrame of ``peer_group`` and ``symbol``."""
    sizes = df.groupBy("peer_group").agg(F.count("*").alias("group_size"))
    return df.join(sizes, "peer_group")


def members_by(securities: DataFrame, group_col: str) -> DataFrame:
    """Assign securities to peer groups by a column such as ``sector``, dropping nulls."""
    members = securities.select(F.col(group_col).alias("peer_group"), "symbol").dropna()
    if input_bytes(securities) > _SHORT_LIST_BYTES:
        return with_group_sizes(members)
    group_size = F.count("*").over(Window.partitionBy("peer_group"))
    return members.coalesce(1).withColumn("group_size", group_size)


def as_one_group(df: DataFrame, n_symbols: int) -> DataFrame:
    """Assign all rows to a single peer group of approximately ``n_symbols`` symbols."""
    return df.withColumns(
        {"peer_group": F.lit(""), "group_size": F.lit(max(n_symbols, 1))}
    )


def members_from_symbols(spark: SparkSession, symbols: Sequence[str]) -> DataFrame:
    """Build a single peer group from the given symbols."""
    symbol = explode_literals(sorted(set(symbols)), "string").alias("symbol")
    return as_one_group(spark.range(1, numPartitions=1).select(symbol), len(symbols))


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Emit a row per member and tile, with the member's ``block`` and the ``other`` block."""
    n_blocks = F.ceil(F.col("group_size") / block_size).cast("int")
    block = hash_bucket(n_blocks, "symbol")
    other = explode_range(n_blocks)
    return members.withColumns({"block": block, "other": other})


def symbol_pairs(members: DataFrame, block_size: int = 1024) -> DataFrame:
    """Generate the pairs in each ``peer_group``, with ``sec1 < sec2``, using a tiled self-join."""
    tiled = _assign_tiles(members, block_size)
    left = tiled.selectExpr("peer_group", "block", "other", "symbol AS sec1")
    right = tiled.selectExpr(
        "peer_group", "other AS block", "block AS other", "symbol AS sec2"
    )
    pairs = left.join(right.hint("merge"), ["peer_group", "block", "other"]).where(
        "sec1 < sec2"
    )
    return pairs.select("peer_group", "sec1", "sec2")


@dataclass(frozen=True)
class Tile:
    """The series of one tile within one segment.

    ``values`` has a row per symbol, in bytewise order, and a column per entry of ``buckets``; NaN
    marks a missing value. ``first`` and ``second`` are the row indices of the tile's pairs.
    """

    segment: int | None
    buckets: np.ndarray
    values: np.ndarray
    first: np.ndarray
    second: np.ndarray


Kernel = Callable[[Tile], tuple[np.ndarray, dict[str, np.ndarray]]]
"""Returns each output row's index into the tile's pairs, and the result columns; NaN means null."""


def _run_kernel(
    table: pa.Table,
    kernel: Kernel,
    group_cols: Sequence[str],
    schema: pa.Schema,
    diagonal: bool,
) -> pa.Table:
    table = table.sort_by("symbol")
    block = table["block"].to_numpy()
    other = table["other"].to_numpy()
    first, second = np.nonzero(
        np.triu(other[:, None] == block[None, :], 0 if diagonal else 1)
    )

    bucket_lists = table["buckets"].combine_chunks()
    buckets, col_idx = np.unique(bucket_lists.flatten().to_numpy(), return_inverse=True)
    values = np.full((table.num_rows, len(buckets)), np.nan)
    row_idx = np.repeat(
        np.arange(table.num_rows), bucket_lists.value_lengths().to_numpy()
    )
    values[row_idx, col_idx] = table["values"].combine_chunks().flatten().to_numpy()

    pair_idx, results = kernel(
        Tile(table["segment"][0].as_py(), buckets, values, first, second)
    )
    columns = {
        name: pa.array(result, from_pandas=True) for name, result in results.items()
    }
    columns |= {name: table[name].take(first[pair_idx]) for name in group_cols}
    columns |= {
        "sec1": table["symbol"].take(first[pair_idx]),
        "sec2": table["symbol"].take(second[pair_idx]),
    }
    return pa.table(columns).select(schema.names).cast(schema)


def map_tiles(
    packed_df: DataFrame,
    kernel: Kernel,
    result_schema: str,
    by: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
    diagonal: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to the members' packed series, grouped by tile, segment and ``by``.

    Series are replicated once per block in their group instead of once per pair, and per-interval
    pairs are never materialised as rows. The output has ``by``, ``segment``, ``sec1``, ``sec2``
    and the columns of ``result_schema``. With ``diagonal``, symbols also pair with themselves.
    """
    group_cols = [*by, "segment"]
    pair_schema = StructType.fromDDL(f"sec1 string, sec2 string, {result_schema}")
    schema = StructType(
        [*(packed_df.schema[name] for name in group_cols), *pair_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(table: pa.Table) -> pa.Table:
        return _run_kernel(table, kernel, group_cols, arrow_schema, diagonal)

    tile = F.struct(
        *group_cols,
        "peer_group",
        F.least("block", "other"),
        F.greatest("block", "other"),
    )
    tiled = _assign_tiles(packed_df, block_size).withColumn("tile", tile)
    return (
        hash_repartition(tiled, "tile")
        .groupBy("tile")
        .applyInArrow(apply_kernel, schema)
    )


def with_placeholder_series(packed_df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Append an empty, null-segment series per row of ``symbols`` so every pair is generated."""
    placeholders = symbols.selectExpr(
        "*",
        "bigint(NULL) AS segment",
        "CAST(array() AS ARRAY<BIGINT>) AS buckets",
        "CAST(array() AS ARRAY<DOUBLE>) AS values",
    )
    return packed_df.unionByName(placeholders)
