"""Queries on text matrices. The file jobs run on the folders restored from ``matrix_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import MINUTE_MS
from ticklab.jobs import matrices as jobs
from ticklab.jobs.return_export import export_returns
from ticklab.operators.audits import audit_matrices
from ticklab.plans import sql_parts as sql
from ticklab.plans.inputs import load_session_returns
from ticklab.sources.archive import restore_matrices
from ticklab.sources.matrix_text import escaped_folder_path
from ticklab.sources.tables import load
from ticklab.storage.scratch import scratch_path


def _load_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "matrix_lines"), load(spark, data_dir, "matrix_sizes")


def _restore_folders(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    folder_filter = F.col("folder").isin(*names)
    lines, sizes = (
        table.where(folder_filter) for table in _load_archive(spark, data_dir)
    )
    root = restore_matrices(lines, sizes, scratch_path(spark, "matrices"))
    return [escaped_folder_path(root, name) for name in names]


def _parse_field_sql(
    index: int, pattern: str = sql.INTEGER_PATTERN, kind: str = "BIGINT"
) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], {pattern}) THEN try_cast(f[{index}] AS {kind}) END"


VALID_SIZES_SQL = f"""
SELECT folder, {_parse_field_sql(1)} AS n_rows, {_parse_field_sql(2)} AS n_cols
FROM (SELECT folder, string_split(size_line, chr(9)) AS f FROM matrix_sizes)
WHERE n_rows > 0 AND n_cols > 0
"""

PARSED_CELLS_SQL = rf"""
SELECT folder, tag, i, j, v, CASE
    WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
    WHEN i IS NULL OR j IS NULL OR NOT coalesce(isfinite(v), false) THEN 'malformed'
    WHEN i < 0 OR j < 0 OR i >= n_rows OR j >= n_cols THEN 'out_of_range'
    ELSE 'cell' END AS kind
FROM (SELECT *, f[1] AS tag, {_parse_field_sql(2)} AS i, {_parse_field_sql(3)} AS j,
             {_parse_field_sql(4, sql.NUMBER_PATTERN, "DOUBLE")} AS v
      FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM matrix_lines))
LEFT JOIN ({VALID_SIZES_SQL}) USING (folder)
"""


def matrix_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all text matrices into one typed table, validated against their declared sizes."""
    root = restore_matrices(
        *_load_archive(spark, data_dir), scratch_path(spark, "matrices")
    )
    return jobs.ingest(spark, root, scratch_path(spark, "cells")).output


MATRIX_INGEST_SQL = f"""
SELECT folder, tag, i, j, max(v) AS v, count(*) AS n_lines
FROM ({PARSED_CELLS_SQL}) WHERE kind = 'cell' GROUP BY folder, tag, i, j HAVING max(v) <> 0
"""

_LEFT = f"(SELECT * FROM ({MATRIX_INGEST_SQL}) WHERE folder = 'mat_a' AND tag = 'A')"
_RIGHT = f"(SELECT * FROM ({MATRIX_INGEST_SQL}) WHERE folder = 'mat_b' AND tag = 'B')"


def matrix_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the matrices in ``mat_a`` and ``mat_b``, returning each cell and its output line."""
    left_path, right_path = _restore_folders(spark, data_dir, "mat_a", "mat_b")
    return jobs.multiply(
        spark, left_path, right_path, scratch_path(spark, "product")
    ).output


MATRIX_PRODUCT_JOB_SQL = f"""
SELECT i, j, v, concat_ws(chr(9), 'C', i, j, if(v < 0, '-', '') || CAST(
           round(CAST(CAST(abs(v) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS VARCHAR)) AS cell_line
FROM {sql.product(_LEFT, _RIGHT)}
"""


def matrix_transpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose ``mat_a`` into a new folder for use as the right operand of a product."""
    (source_path,) = _restore_folders(spark, data_dir, "mat_a")
    return jobs.transpose_folder(
        spark, source_path, scratch_path(spark, "transpose")
    ).output


MATRIX_TRANSPOSE_JOB_SQL = f"SELECT 'B' AS tag, a.j AS i, a.i AS j, v FROM {_LEFT} a"


def matrix_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text matrix's declared and observed shape, invalid lines and conflicting cells."""
    return audit_matrices(*_load_archive(spark, data_dir))


MATRIX_FOLDER_AUDIT_SQL = f"""
SELECT folder, CASE WHEN n_rows IS NOT NULL THEN 'valid'
                    WHEN size_line IS NOT NULL THEN 'malformed' ELSE 'missing' END AS size_status,
       n_rows, n_cols, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'malformed') AS n_malformed,
       count(*) FILTER (kind = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (kind = 'cell') AS n_valid,
       count(DISTINCT (i, j)) FILTER (kind = 'cell') AS n_positions,
       count(DISTINCT (i, j)) FILTER (kind = 'cell' AND v < greatest_v) AS n_conflicts,
       coalesce(max(i + 1) FILTER (kind = 'cell'), 0) AS used_rows,
       coalesce(max(j + 1) FILTER (kind = 'cell'), 0) AS used_cols
FROM (SELECT *, max(v) OVER (PARTITION BY folder, kind, i, j) AS greatest_v
      FROM ({PARSED_CELLS_SQL}))
FULL JOIN (SELECT * FROM matrix_sizes LEFT JOIN ({VALID_SIZES_SQL}) USING (folder)) USING (folder)
GROUP BY ALL
"""


def return_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five-minute returns to a matrix folder, with intervals as rows, symbols as columns."""
    returns = load_session_returns(spark, data_dir, 5 * MINUTE_MS)
    return export_returns(returns, 5 * MINUTE_MS, scratch_path(spark, "return-matrix"))


RETURN_MATRIX_EXPORT_SQL = f"""
SELECT dense_rank() OVER (ORDER BY start) - 1 AS i, dense_rank() OVER (ORDER BY symbol) - 1 AS j,
       start, symbol, r AS v
FROM {sql.returns(300000)} QUALIFY r <> 0
"""
