"""Convert numeric data between Spark array columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_SUM_SCHEMA = "cell bigint, v double"


def arrow_to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix."""
    return column.flatten().to_numpy().reshape(-1, width)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_partial_sum(values: np.ndarray) -> pa.RecordBatch:
    """Convert a task's partial sum, a small array, to a batch with ``PARTIAL_SUM_SCHEMA``."""
    return pa.record_batch({"cell": np.arange(values.size), "v": values.ravel()})


def collect_sum(partial_sums: DataFrame) -> np.ndarray:
    """Aggregate partial sums in Spark and collect only the total to the client, as a flat array."""
    totals_df = partial_sums.groupBy("cell").agg(F.sum("v").alias("v"))
    return totals_df.toArrow().sort_by("cell")["v"].to_numpy()
