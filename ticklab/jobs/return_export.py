"""Export market returns as a matrix directory, as input for the matrix jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.clock import interval_start
from ticklab.operators.series import with_exclusive_prefix_sum
from ticklab.operators.skew import balanced_join
from ticklab.sinks.layout import write_table
from ticklab.sinks.matrix_text import write_matrix
from ticklab.sources.matrix_text import Shape, read_matrix
from ticklab.storage.scratch import Sized, observe_metrics, stage


def _write_index_mapping(labels: DataFrame, index_col: str, path: str) -> Sized:
    """Assign zero-based indices to the sorted distinct rows of ``labels`` and write the mapping."""
    distinct_labels = labels.distinct().selectExpr("*", "0 AS series", "1L AS one")
    indexed = with_exclusive_prefix_sum(
        distinct_labels, ["series"], labels.columns, "one", index_col
    )
    observed, observation = observe_metrics(indexed.select(index_col, *labels.columns))
    return Sized(
        write_table(observed, path), observation.get["rows"], observation.get["bytes"]
    )


def export_returns(
    returns: DataFrame, width_ms: int, output: str, tag: str = "A"
) -> DataFrame:
    """Write returns as a matrix directory with one row per interval and one column per symbol.

    ``<output>/rows`` maps ``i`` to ``start`` and ``<output>/columns`` maps ``j`` to ``symbol``.
    Returns the entries read back from the output, joined with their labels.
    """
    start = interval_start(width_ms).alias("start")
    staged_returns = stage(returns.select(start, "symbol", F.col("r").alias("v"))).frame
    row_index = _write_index_mapping(
        staged_returns.select("start"), "i", f"{output}/rows"
    )
    column_index = _write_index_mapping(
        staged_returns.select("symbol"), "j", f"{output}/columns"
    )
    entries = balanced_join(
        balanced_join(staged_returns, row_index, ["start"]), column_index, ["symbol"]
    )
    shape = Shape(row_index.rows, column_index.rows)
    write_matrix(entries.where("v <> 0"), output, shape, tag)
    written = read_matrix(returns.sparkSession, output, shape, tag).select(
        "i", "j", "v"
    )
    labelled = balanced_join(
        balanced_join(written, row_index, ["i"]), column_index, ["j"]
    )
    return labelled.select("i", "j", "start", "symbol", "v")
