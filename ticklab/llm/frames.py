"""Helpers for running NumPy kernels on slices of DataFrame rows."""

import pickle
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_bucket
from ticklab.llm import ragged
from ticklab.session import with_default_settings
from ticklab.storage.scratch import Sized, Staged, stage

SLICE_BYTES = 2 << 20
"""Bytes of text per kernel call, which bounds memory use. A single longer text can exceed it."""

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    _ARROW_BATCH_BYTES_KEY: 2 * SLICE_BYTES,
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Operators apply this limit to the steps they run eagerly, but their last step runs on write.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _STAGING_CONF[_ARROW_BATCH_BYTES_KEY])


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column_name: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``limit`` bytes or elements of the given column."""
    for batch in batches:
        for row_slice in ragged.chunk_slices(
            ragged.value_lengths(batch[column_name]), limit
        ):
            yield batch[row_slice]


def apply_sliced_udf(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of ``columns``, sized by the first column."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), "0", limit
        ):
            yield kernel(*batch.columns)

    arguments = F.struct(*(column.alias(str(i)) for i, column in enumerate(columns)))
    # Mark the UDF nondeterministic so Catalyst won't copy it into a later filter and run it twice.
    return F.arrow_udf(evaluate, result_type).asNondeterministic()(arguments)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker loads it only once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = f"result_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions; add ``columns``."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_row(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add the given result columns."""
    temp_name = f"results_{uuid.uuid4().hex}"
    unpacked = df.select("row.*", F.struct(*result_cols).alias(temp_name))
    return with_struct_fields(unpacked, F.col(temp_name)).drop(temp_name)


def row_key() -> dict[str, Column]:
    """Return the document key: ``doc_id``, plus a ``variant`` hash for ids with multiple texts."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "variant": F.xxhash64("text")}


def deduplicate_sorted_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row for each ``row_key``. The batch must be sorted by that key."""
    return batch.filter(
        ragged.run_start_mask(batch["doc_id"].to_numpy(), batch["variant"].to_numpy())
    )


def materialize(df: DataFrame, **metrics: Column) -> Staged:
    """Stage a DataFrame using small Arrow batches, and clean up its shuffle files once written."""
    with with_default_settings(df.sparkSession, _STAGING_CONF):
        return stage(df, **metrics)


def skew_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join to a materialized table that has unique keys and grows with the corpus.

    Both sides are shuffled solely for the join, which lets adaptive query execution split a hot
    key in ``left`` across multiple tasks.
    """
    return left.join(right.hint("merge"), keys, how)


def bounded_sample(table: Sized, max_rows: int, *by: str) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by a hash of the ``by`` columns."""
    n_buckets = max(1, table.rows // (2 * max_rows))
    sampled = table.frame.where(hash_bucket(n_buckets, *by) == 0)
    return sampled.orderBy(F.xxhash64(*by), *by).limit(max_rows)
