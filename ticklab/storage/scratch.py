"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and has an exact known size, which
the operators use to choose between a broadcast and a shuffle.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from ticklab.functions.numeric import or_zero
from ticklab.storage import files

# Conservative estimates of the memory used per row and per column in a join's hash table.
_ROW_BYTES = 80
_COLUMN_BYTES = 16

_app_scratch_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[list["Staged"] | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _app_scratch_folders:
        folder = f"{shared_folder}/ticklab-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_folders[key] = folder
    return f"{_app_scratch_folders[key]}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and the bytes in its strings and arrays."""

    frame: DataFrame
    rows: int
    variable_bytes: int = 0

    @property
    def size_bytes(self) -> int:
        """An upper bound on the in-memory size of the rows."""
        row_bytes = _ROW_BYTES + _COLUMN_BYTES * len(self.frame.columns)
        return self.rows * row_bytes + self.variable_bytes

    def narrowed(self, df: DataFrame) -> "Sized":
        """Reuse these size bounds for a projection, filter or aggregate of this DataFrame."""
        return self.repeated(df, 1)

    def repeated(self, df: DataFrame, factor: int) -> "Sized":
        """Scale the size bounds for a DataFrame that contains each row at most ``factor`` times."""
        return Sized(df, self.rows * factor, self.variable_bytes * factor)

    def select(self, *expressions: str) -> "Sized":
        """Apply ``selectExpr``, preserving the size bounds."""
        return self.narrowed(self.frame.selectExpr(*expressions))

    def where(self, condition: Column | str) -> "Sized":
        """Apply ``where``, preserving the size bounds."""
        return self.narrowed(self.frame.where(condition))


@dataclass(frozen=True, kw_only=True)
class Staged(Sized):
    """A scratch table with its exact size and the metrics (``facts``) observed during the write."""

    facts: Mapping[str, Any]
    _path: str = field(repr=False)

    def discard(self) -> None:
        """Delete the table early; neither it nor DataFrames derived from it may be read again."""
        files.remove(self.frame.sparkSession, self._path)


def _variable_bytes(schema: StructType, prefix: str = "") -> Column:
    total = F.lit(0)
    for column in schema:
        name = prefix + column.name
        if isinstance(column.dataType, StringType | BinaryType):
            total += or_zero(F.sum(F.octet_length(name)))
        elif isinstance(column.dataType, ArrayType):
            total += or_zero(F.sum(F.array_size(name))) * 8
        elif isinstance(column.dataType, StructType):
            total += F.count(name) * (8 * len(column.dataType))
            total += _variable_bytes(column.dataType, f"{name}.")
    return total


def observe_metrics(df: DataFrame, **facts: Column) -> tuple[DataFrame, Observation]:
    """Observe the aggregates in ``facts``, plus size metrics, during the DataFrame's next action.

    The size metrics are ``rows`` (the row count) and ``bytes`` (the size of strings and arrays).
    """
    observation = Observation()
    facts |= {"rows": F.expr("count(1)"), "bytes": _variable_bytes(df.schema)}
    metrics = (metric.alias(name) for name, metric in facts.items())
    return df.observe(observation, *metrics), observation


def stage(df: DataFrame, *partition_by: str, **facts: Column) -> Staged:
    """Eagerly write ``df`` to a scratch table, computing the aggregates ``facts`` over all rows."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    observed_df, observation = observe_metrics(df, **facts)
    observed_df.write.partitionBy(*partition_by).parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    metrics = observation.get
    staged = Staged(
        staged_df, metrics["rows"], metrics["bytes"], facts=metrics, _path=path
    )
    if (scoped_tables := _scope.get()) is not None:
        scoped_tables.append(staged)
    return staged


def ensure_sized(df: DataFrame | Sized) -> Sized:
    """Stage a DataFrame unless its size is already known."""
    return df if isinstance(df, Sized) else stage(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables staged within the block on exit, so long-running jobs do not leak storage."""
    tables: list[Staged] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.discard()
