"""Restore text files from archive tables that store one row per line."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.numeric import floor_div
from ticklab.operators.skew import hash_repartition
from ticklab.sources.lines import FILE_NAME_TERMINATOR, escape_line
from ticklab.sources.matrix_text import escaped_folder_path
from ticklab.storage import files

LINES_PER_CHUNK = 250_000


def restore_tape(
    lines: DataFrame,
    folder: str,
    by: Sequence[str] = (),
    piece_lines: int = LINES_PER_CHUNK,
) -> str:
    """Restore ``file_name``, ``line_no`` and ``line_text`` rows to tape files in a new folder.

    Large files are split into chunks that are written in parallel and reassembled by the tape
    reader. ``by`` lists additional partition columns. Returns the folder path.
    """
    keys = [*by, "file_name", "piece"]
    chunked_lines = lines.withColumns(
        {
            "file_name": F.concat("file_name", F.lit(FILE_NAME_TERMINATOR)),
            "piece": floor_div("line_no", piece_lines),
            "line_text": escape_line(F.col("line_text")),
        }
    )
    sorted_lines = hash_repartition(chunked_lines, *keys).sortWithinPartitions(
        *keys, "line_no"
    )
    sorted_lines.select(*keys, "line_text").write.partitionBy(*keys).text(folder)
    return folder


def restore_matrices(lines: DataFrame, sizes: DataFrame, root: str) -> str:
    """Restore each ``folder``'s ``line_text`` and ``size_line`` as a text matrix under a new root.

    Only folder names and size lines (one per matrix) are collected to the driver. Returns the root
    path; use ``escaped_folder_path`` to locate a matrix under it by name.
    """
    spark = lines.sparkSession
    staging_path = f"{root}/_unpacked"
    lines.select("folder", "line_text").write.partitionBy("folder").text(staging_path)
    for name in files.child_names(spark, staging_path):
        folder = escaped_folder_path(root, unquote(name.removeprefix("folder=")))
        files.publish(spark, f"{staging_path}/{name}", f"{folder}/data")
    for name, size_line in sizes.select("folder", "size_line").toLocalIterator():
        folder = escaped_folder_path(root, name)
        files.make_folder(spark, f"{folder}/data")
        files.write_line(spark, f"{folder}/size", size_line)
    return root
