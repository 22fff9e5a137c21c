"""Read text matrices, stored as a folder with cell lines under ``data`` and the shape in ``size``.

A cell line holds a tag, a row, a column and a value, separated by tabs. The size file holds the
row and column counts. Missing cells are zero.
"""

import re
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions import text
from ticklab.functions.columns import with_pushdown_barrier
from ticklab.functions.numeric import is_finite
from ticklab.operators.skew import balanced_join
from ticklab.sources.lines import read_text
from ticklab.storage import files

_ESCAPED_FOLDER_PREFIX = "folder="


class Shape(NamedTuple):
    """The declared row and column counts of a matrix."""

    rows: int
    columns: int


def read_shape(spark: SparkSession, folder: str) -> Shape:
    """Read a matrix's shape from its size file; raise ``ValueError`` if missing or invalid."""
    path = f"{folder}/size"
    if not files.exists(spark, path):
        raise ValueError(f"{folder} has no size file")
    line = files.read_first_line(spark, path)
    fields = line.split("\t")[:2]
    dimensions = [
        int(field) for field in fields if re.fullmatch(text.INTEGER_PATTERN, field)
    ]
    if len(dimensions) < 2 or min(dimensions) < 1:
        raise ValueError(f"{path} does not hold two positive integers: {line!r}")
    return Shape(*dimensions)


def parse_sizes(sizes: DataFrame) -> DataFrame:
    """Replace ``size_line`` with ``size_status`` and, if it is valid, ``n_rows`` and ``n_cols``."""
    fields = F.split("size_line", "\t")
    n_rows, n_cols = (text.parse_integer(F.get(fields, index)) for index in (0, 1))
    is_valid = (n_rows > 0) & (n_cols > 0)
    parsed = {
        "size_status": F.when(is_valid, "valid").otherwise("malformed"),
        "n_rows": F.when(is_valid, n_rows),
        "n_cols": F.when(is_valid, n_cols),
    }
    return sizes.withColumns(parsed).drop("size_line")


def _parse_with_bounds_check(lines: DataFrame) -> DataFrame:
    tag, row, column, value = (F.get("fields", index) for index in range(4))
    typed = lines.withColumn("fields", F.split("line_text", "\t")).withColumns(
        {
            "tag": tag,
            "i": text.parse_integer(row),
            "j": text.parse_integer(column),
            "v": text.parse_number(value),
        }
    )
    well_formed = F.expr("i IS NOT NULL AND j IS NOT NULL") & is_finite("v")
    out_of_range = F.expr("i < 0 OR j < 0 OR i >= n_rows OR j >= n_cols")
    kind = (
        F.when(well_formed, F.when(out_of_range, "out_of_range").otherwise("cell"))
        .when(text.is_blank(F.col("line_text")), "blank")
        .otherwise("malformed")
    )
    parsed = with_pushdown_barrier(kind.alias("kind"), "tag", "i", "j", "v")
    return typed.select(*lines.columns, parsed).drop("n_rows", "n_cols")


def parse_lines(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Parse and classify ``line_text``, checking bounds against each ``folder``'s ``size_line``.

    Adds ``kind`` (``blank``, ``malformed``, ``out_of_range`` or ``cell``), ``tag``, ``i``, ``j``
    and ``v``. Without a valid size, only negative indexes are out of range.
    """
    bounds = parse_sizes(sizes).select("folder", "n_rows", "n_cols")
    return _parse_with_bounds_check(balanced_join(lines, bounds, ["folder"], "left"))


def read_matrix(spark: SparkSession, folder: str, shape: Shape, tag: str) -> DataFrame:
    """Read and parse one matrix, classifying cells that do not match ``tag`` as ``wrong_tag``."""
    bounds = {"n_rows": F.lit(shape.rows), "n_cols": F.lit(shape.columns)}
    parsed = _parse_with_bounds_check(
        read_text(spark, [f"{folder}/data"]).withColumns(bounds)
    )
    kind = F.col("kind")
    has_wrong_tag = (kind == "cell") & (F.col("tag") != tag)
    return parsed.withColumn("kind", F.when(has_wrong_tag, "wrong_tag").otherwise(kind))


def escaped_folder_path(root: str, name: str) -> str:
    """Return a path that ``read_folders`` decodes to ``name``, even for an invalid folder name."""
    return f"{root}/{_ESCAPED_FOLDER_PREFIX}{quote(name, safe='')}"


def _folder_name(spark: SparkSession, root: str) -> Column:
    """Extract the name of the folder directly under ``root`` from the URI column ``path``."""
    depth = len(PurePosixPath(files.absolute_path(spark, root)).parents)
    folder_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/([^/]+)"
    name = text.percent_decode(F.regexp_extract("path", folder_pattern, 1))
    unescaped = text.percent_decode(
        F.substr(name, F.lit(len(_ESCAPED_FOLDER_PREFIX) + 1))
    )
    return F.when(name.startswith(_ESCAPED_FOLDER_PREFIX), unescaped).otherwise(name)


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read and parse every matrix folder in ``root``; ``data`` and ``size`` may be missing."""
    names = files.child_names(spark, root)
    folder = _folder_name(spark, root)

    def read_subpath(subpath: str, whole_text: bool) -> DataFrame:
        paths = [f"{root}/{name}/{subpath}" for name in names]
        existing_paths = [path for path in paths if files.exists(spark, path)]
        return read_text(spark, existing_paths, whole_text).withColumn("folder", folder)

    first_line = F.regexp_extract("line_text", r"\A[^\r\n]*", 0).alias("size_line")
    sizes = read_subpath("size", whole_text=True).select("folder", first_line)
    return parse_lines(read_subpath("data", whole_text=False), sizes)
