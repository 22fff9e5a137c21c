"""Schemas and readers for the typed input tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklab.storage.scratch import Sized

SCHEMAS = {
    "deals": (
        "deal_id bigint, symbol string, trade_system string, moment timestamp_ntz, price double,"
        " volume bigint, open_pos bigint, direction string, received_at timestamp_ntz"
    ),
    "tape_lines": "file_name string, line_no bigint, line_text string",
    "securities": (
        "symbol string, underlying string, sector string, expiry_date date, tick_size double"
    ),
    "candle_runs": (
        "run_id bigint, symbol_pattern string, date_from int, date_to int, time_from int,"
        " time_to int, width_ms bigint, anchor string"
    ),
    "basket_weights": "basket_id bigint, symbol string, weight double",
    "matrix_lines": "folder string, file_name string, line_no bigint, line_text string",
    "matrix_sizes": "folder string, size_line string",
    "matrix_cells": "tag string, i bigint, j bigint, v double",
    "matrix_changes": "change_id bigint, i bigint, j bigint, v double, changed_at timestamp_ntz",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the declared schema of table ``name``, avoiding schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def from_records(spark: SparkSession, records: Iterable[tuple], schema: str) -> Sized:
    """Build a small DataFrame of job parameters, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    rows = [dict(zip(spark_schema.names, record)) for record in records]
    table = pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))
    return Sized(
        spark.createDataFrame(table, spark_schema), table.num_rows, table.nbytes
    )
