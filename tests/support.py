"""Shared test helpers."""

import datetime as dt
import itertools
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklab.operators.skew import BROADCAST_BYTES, TASK_ROWS
from ticklab.session import overriding
from ticklab.sources.tables import SCHEMAS
from ticklab.storage import files

LOW_MEMORY_CONF = {
    BROADCAST_BYTES: 0,
    TASK_ROWS: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
"""Settings that force small inputs through the code paths for large and skewed data."""


def data_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor such as ``sf0.001``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``directory``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{directory}/{name}.parquet'"
        )
    return connection


def run_duckdb_sql(directory: str, statement: str) -> pa.Table:
    """Run a DuckDB statement on the tables in ``directory`` and return an Arrow table."""
    return pa.table(connect_duckdb(directory).sql(statement))


def to_arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def frame(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(
        to_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def approx_rows(expected: Iterable[tuple], tolerance: float = 1e-9) -> list[tuple]:
    """Wrap the floats in each row in ``pytest.approx`` with an absolute tolerance."""
    return [
        tuple(
            pytest.approx(v, abs=tolerance) if isinstance(v, float) else v
            for v in record
        )
        for record in expected
    ]


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-11
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


settings = overriding


@contextmanager
def written_plans() -> Iterator[list]:
    """Capture the physical plan of every DataFrame written as Parquet within the block."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan()
        plans.append(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield plans


@contextmanager
def scans() -> Iterator[list[str]]:
    """Capture the first root path of each Parquet scan collected or written within the block."""
    original_collect = ClassicDataFrame.collect
    original_parquet = DataFrameWriter.parquet
    paths = []

    def record_scan_paths(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                paths.append(leaf.relation().location().rootPaths().head().toString())

    def collect_spy(df: DataFrame) -> list:
        record_scan_paths(df)
        return original_collect(df)

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        record_scan_paths(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "collect", collect_spy)
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield paths


def find_shuffle_exchanges(plan) -> Iterator:
    """Yield the shuffle exchange nodes in a physical plan."""
    if plan.nodeName() == "Exchange":
        yield plan
    for i in range(plan.children().size()):
        yield from find_shuffle_exchanges(plan.children().apply(i))


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Fail commit ``number`` (1-based, across all tables) after its data files are written."""
    original_publish = files.publish
    commit_counter = itertools.count(1)

    def publish_or_crash(spark: SparkSession, staging_path: str, target: str) -> None:
        if "/manifests/" in target and next(commit_counter) == number:
            raise SimulatedCrash(target)
        original_publish(spark, staging_path, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish", publish_or_crash)
        yield


def write_tables(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write each named input table as Parquet and return the directory path."""
    for name, records in tables.items():
        pq.write_table(
            to_arrow_table(records, SCHEMAS[name]), directory / f"{name}.parquet"
        )
    return str(directory)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_lines(directory: Path) -> list[str]:
    """Read the lines of all part files under ``directory``, in file path order."""
    part_files = sorted(directory.rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def at(time: str, day: int = 11) -> dt.datetime:
    """Return a timestamp for the given time and day in January 2011."""
    return dt.datetime.fromisoformat(f"2011-01-{day:02d} {time}")


def make_deal(
    deal_id: int,
    symbol: str | None,
    traded_at: dt.datetime | None,
    price: float | None,
    received_at: dt.datetime | None = None,
    volume: int | None = 1,
    open_pos: int | None = None,
    direction: str | None = "B",
) -> tuple:
    """Build a row of the deals feed; ``received_at`` defaults to ``traded_at``."""
    return (
        deal_id,
        symbol,
        "F",
        traded_at,
        price,
        volume,
        open_pos,
        direction,
        received_at or traded_at,
    )


def create_deals_df(spark: SparkSession, deals: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows built by ``make_deal``."""
    return frame(spark, deals, SCHEMAS["deals"])


def to_coo_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert the nonzero entries of a matrix to a DataFrame in coordinate (COO) format."""
    records = (
        (int(i), int(j), float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))
    )
    return frame(spark, records, "i bigint, j bigint, v double")


def to_dense_array(
    entries: pa.Table, shape: tuple[int, int] | None = None, value_col: str = "v"
) -> np.ndarray:
    """Convert COO entries to a dense array, asserting that their coordinates are unique."""
    i = entries["i"].to_numpy()
    j = entries["j"].to_numpy()
    assert len(set(zip(i, j))) == len(i)
    matrix = np.zeros(shape or (i.max() + 1, j.max() + 1))
    matrix[i, j] = entries[value_col].to_numpy()
    return matrix


def random_closes(
    n_symbols: int, buckets: range, seed: int = 0
) -> dict[str, dict[int, float]]:
    """Generate close prices by symbol and bucket with varied gaps, plus three degenerate series."""
    rng = np.random.default_rng(seed)
    closes = {
        f"S{symbol_index:02d}": {
            bucket: float(rng.integers(90, 110))
            for bucket in buckets
            if rng.random() < (0.9, 0.5, 0.15)[symbol_index % 3]
        }
        for symbol_index in range(n_symbols)
    }
    closes["FLAT"] = dict.fromkeys(buckets, 7.0)
    closes["ZERO"] = {bucket: float(bucket % 9 - 4) for bucket in buckets[::2]}
    closes["ÖNCE"] = {buckets.stop + 1000: 1.0}
    return closes


def create_closes_df(
    spark: SparkSession, closes: dict[str, dict[int, float]]
) -> DataFrame:
    """Create a DataFrame from close prices keyed by symbol and bucket."""
    records = (
        (symbol, *point)
        for symbol, series in closes.items()
        for point in series.items()
    )
    return frame(spark, records, "symbol string, bucket bigint, close double")


def reference_pair_correlation(
    left_closes: dict[int, float], right_closes: dict[int, float], lag: int = 0
) -> tuple[float | None, int]:
    """Compute the reference Pearson correlation and count of returns over matched buckets."""
    buckets = sorted(bucket for bucket in left_closes if bucket + lag in right_closes)
    x = np.array([left_closes[bucket] for bucket in buckets])
    y = np.array([right_closes[bucket + lag] for bucket in buckets])
    n_returns = max(len(buckets) - 1, 0)
    if n_returns < 2 or not (x[:-1].all() and y[:-1].all()):
        return None, n_returns
    x, y = np.diff(x) / x[:-1], np.diff(y) / y[:-1]
    if math.prod((np.ptp(x), np.ptp(y))) == 0:
        return None, n_returns
    return float(np.corrcoef(x, y)[0, 1]), n_returns
