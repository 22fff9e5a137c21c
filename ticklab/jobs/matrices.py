"""Batch jobs on matrix folders. Each job quarantines invalid lines in ``<output>/rejects``."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.jobs.result import JobResult
from ticklab.matrix import blocked, product
from ticklab.matrix.cells import transpose
from ticklab.session import with_shuffle_partitions
from ticklab.sinks.layout import write_table
from ticklab.sinks.matrix_text import (
    validate_value_format,
    read_cell_lines,
    write_matrix,
)
from ticklab.sources.matrix_text import Shape, read_folders, read_matrix, read_shape
from ticklab.storage import files
from ticklab.storage.scratch import Staged, stage

DENSITY_THRESHOLD = 0.1
"""Minimum density of both operands for using dense block multiplication."""

_IS_NONZERO_CELL = "kind = 'cell' AND v <> 0"


def _stage_parsed_lines(parsed_lines: DataFrame, *keys: str) -> Staged:
    """Stage each cell's max value and distinct invalid lines, with counts, to avoid reparsing."""
    is_cell = F.col("kind") == "cell"
    cell_keys = [F.when(is_cell, F.col(name)).alias(name) for name in ("tag", "i", "j")]
    reject_keys = [
        F.when(~is_cell, F.col(name)).alias(name) for name in ("path", "line_text")
    ]
    deduplicated = (
        parsed_lines.where("kind <> 'blank'")
        .groupBy(*keys, "kind", *cell_keys, *reject_keys)
        .agg(F.max("v").alias("v"), F.count("*").alias("n_lines"))
    )
    n_rejected = F.expr("coalesce(sum(IF(kind = 'cell', 0, n_lines)), 0)")
    return stage(
        deduplicated, rejected=n_rejected, n_cells=F.count_if(F.expr(_IS_NONZERO_CELL))
    )


def _get_nonzero_cells(staged: Staged) -> DataFrame:
    return staged.frame.where(_IS_NONZERO_CELL)


def _get_rejects(staged: Staged, *keys: str) -> DataFrame:
    invalid_lines = staged.frame.where("kind <> 'cell'")
    return invalid_lines.selectExpr(
        *keys, "path", "line_text", "kind AS reason", "n_lines"
    )


def _check_output_not_input(spark: SparkSession, output: str, *sources: str) -> None:
    if any(files.is_same_path(spark, output, source) for source in sources):
        raise ValueError(f"{output} is also an input of the job")


def _compute_product(
    a: Staged, b: Staged, shapes: tuple[Shape, Shape], groups: int
) -> DataFrame:
    a_cells, b_cells = (
        _get_nonzero_cells(operand).select("i", "j", "v") for operand in (a, b)
    )
    densities = (
        operand.facts["n_cells"] / math.prod(shape)
        for operand, shape in zip((a, b), shapes)
    )
    if min(densities) >= DENSITY_THRESHOLD:
        return blocked.dense_product(
            blocked.Operands.of(a_cells, b_cells), groups
        ).where("v <> 0")
    return product.multiply(a_cells, b.narrowed(b_cells), groups)


def multiply(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    tags: str = "ABC",
    value_format: str = "%.3f",
    groups: int = 1,
    partitions: int | None = None,
) -> JobResult:
    """Multiply the matrices in ``left`` and ``right`` and write the product to ``output``.

    ``tags`` has one character for each of the three matrices. ``groups`` is the minimum number of
    blocks per side and ``partitions`` is the number of tasks that sum and write the product;
    neither affects the cell values. The result contains each cell's unrounded ``v`` and the
    ``cell_line`` written for it.
    """
    if len(tags) != 3:
        raise ValueError(f"tags must be three characters, not {tags!r}")
    product.validate_groups(groups)
    validate_value_format(spark, value_format)
    _check_output_not_input(spark, output, left, right)
    left_shape = read_shape(spark, left)
    right_shape = read_shape(spark, right)
    if left_shape.columns != right_shape.rows:
        raise ValueError(f"cannot multiply {tuple(left_shape)} by {tuple(right_shape)}")

    a = _stage_parsed_lines(read_matrix(spark, left, left_shape, tags[0]))
    b = _stage_parsed_lines(read_matrix(spark, right, right_shape, tags[1]))
    with with_shuffle_partitions(spark, partitions):
        cells = stage(_compute_product(a, b, (left_shape, right_shape), groups)).frame

    shape = Shape(left_shape.rows, right_shape.columns)
    write_table(_get_rejects(a).unionByName(_get_rejects(b)), f"{output}/rejects")
    write_matrix(cells, output, shape, tags[2], value_format, partitions)
    lines = read_cell_lines(spark, output)
    n_rejected = a.facts["rejected"] + b.facts["rejected"]
    return JobResult(cells.join(lines.hint("merge"), ["i", "j"]), n_rejected)


def transpose_folder(
    spark: SparkSession,
    source: str,
    output: str,
    tags: str = "AB",
    partitions: int | None = None,
) -> JobResult:
    """Transpose a matrix folder without rounding. ``tags`` gives the input and output tags."""
    if len(tags) != 2:
        raise ValueError(f"tags must be two characters, not {tags!r}")
    _check_output_not_input(spark, output, source)
    shape = read_shape(spark, source)
    staged = _stage_parsed_lines(read_matrix(spark, source, shape, tags[0]))
    transposed_shape = Shape(shape.columns, shape.rows)
    write_table(_get_rejects(staged), f"{output}/rejects")
    write_matrix(
        transpose(_get_nonzero_cells(staged)),
        output,
        transposed_shape,
        tags[1],
        partitions=partitions,
    )
    output_cells = read_matrix(spark, output, transposed_shape, tags[1]).where(
        "kind = 'cell'"
    )
    return JobResult(
        output_cells.select("tag", "i", "j", "v"), staged.facts["rejected"]
    )


def ingest(spark: SparkSession, root: str, output: str) -> JobResult:
    """Load all matrix folders under ``root`` into the ``<output>/cells`` table, overwriting it."""
    staged = _stage_parsed_lines(read_folders(spark, root), "folder")
    write_table(_get_rejects(staged, "folder"), f"{output}/rejects")
    cells = _get_nonzero_cells(staged).select("folder", "tag", "i", "j", "v", "n_lines")
    return JobResult(
        write_table(cells, f"{output}/cells", "folder"), staged.facts["rejected"]
    )
