"""Text sink for matrices, using the folder layout that the matrix reader expects."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.columns import with_pushdown_barrier
from ticklab.sinks.layout import repartition_by_keys
from ticklab.sources.lines import read_text
from ticklab.sources.matrix_text import Shape
from ticklab.storage import files


def validate_value_format(spark: SparkSession, value_format: str) -> None:
    """Fail fast on an invalid format string, before an overwrite deletes the existing output."""
    try:
        spark.sql("VALUES (0D) AS cell(v)").select(
            F.format_string(value_format, "v")
        ).collect()
    except IllegalArgumentException:
        raise ValueError(
            f"{value_format!r} is not a Java format for one number"
        ) from None


def write_matrix(
    cells: DataFrame,
    folder: str,
    shape: Shape,
    tag: str,
    value_format: str | None = None,
    partitions: int | None = None,
) -> None:
    """Overwrite ``<folder>/data`` with the cells, then ``<folder>/size`` with the shape.

    ``value_format`` is a Java format string such as ``%.3f``, which may round small nonzero values
    to ``0.000``. If it is omitted, values are written with enough precision to round-trip exactly.
    """
    if partitions is not None:
        cells = repartition_by_keys(cells, partitions, "i", "j")
    value = "v" if value_format is None else F.format_string(value_format, "v")
    lines = cells.select(F.concat_ws("\t", F.lit(tag), "i", "j", value))
    lines.write.mode("overwrite").text(f"{folder}/data")
    files.write_line(
        cells.sparkSession, f"{folder}/size", f"{shape.rows}\t{shape.columns}"
    )


def read_cell_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read matrix text files into ``i``, ``j`` and ``cell_line`` columns."""
    indices = (
        F.get("fields", n).cast("bigint").alias(name)
        for n, name in ((1, "i"), (2, "j"))
    )
    lines = read_text(spark, [f"{folder}/data"]).withColumn(
        "fields", F.split("line_text", "\t")
    )
    return lines.select(
        with_pushdown_barrier(*indices), F.col("line_text").alias("cell_line")
    )
