"""Read text files of any size as numbered lines, using parallel input splits.

A file's name is its path relative to the root folder. A large file may also be stored in chunks,
as ``file_name=<name>~/piece=<number>/<part>``, and is then treated as a single file ``<name>``.
In chunked files, lines that are unsafe as plain text are base64-encoded and prefixed with an
escape character.
"""

import math
import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_bucket
from ticklab.functions.text import percent_decode
from ticklab.operators.skew import (
    BROADCAST_BYTES,
    broadcast_if_small,
    coalesce_if_tiny,
    get_setting,
)
from ticklab.session import with_default_settings
from ticklab.storage import files
from ticklab.storage.scratch import Sized, stage

FILE_NAME_TERMINATOR = "~"
"""Suffix for a chunked file's name, so that even an empty name gives a regular folder name."""

_CHUNK_PATH_PATTERN = (
    rf"^((?:.*/)?)file_name=([^/]*){FILE_NAME_TERMINATOR}/piece=(-?[0-9]+)/[^/]+$"
)
_ESCAPE_CHAR = "\x1b"
_SPLIT_KEYS = ["path", "split_start"]

# Session config is shared across threads, so one must not reset it between another's two passes.
_split_size_locks = WeakKeyDictionary()


@dataclass(frozen=True)
class NumberedLines:
    """All lines and the marked subset, each as ``file_name``, ``line_no`` and ``line_text``.

    If ``groups`` is 1, the lines are not shuffled. Otherwise their index is too large to broadcast,
    and ``groups`` is the number of file groups needed for each group's index to fit.
    """

    lines: DataFrame
    marked: Sized
    groups: int


def escape_line(line: Column) -> Column:
    """Escape a line for a chunk, since readers split on line breaks and drop a byte-order mark."""
    encoded = F.concat(F.lit(_ESCAPE_CHAR), F.translate(F.base64(line), "\r\n", ""))
    return F.when(line.rlike(f"[\r\n]|^[\ufeff{_ESCAPE_CHAR}]"), encoded).otherwise(
        line
    )


def _source_file_key() -> Column:
    """Return a key shared by all splits and chunks of the same file."""
    return F.regexp_replace("path", "/piece=-?[0-9]+/[^/]+$", "")


def group_splits_by_file(
    splits: DataFrame, n_groups: int, seed: int
) -> list[DataFrame]:
    """Hash-partition whole files into groups; reading a group opens only its own files."""
    bucket = hash_bucket(n_groups, _source_file_key(), F.lit(seed))
    return [splits.where(bucket == bucket_id) for bucket_id in range(n_groups)]


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source with its file path and split offset."""
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
    )


def read_text(
    spark: SparkSession, paths: Sequence[str], whole_text: bool = False
) -> DataFrame:
    """Recursively read the files at the literal (non-glob) ``paths``, with split metadata."""
    if not paths:
        return spark.createDataFrame(
            [], "line_text string, path string, split_start bigint"
        )
    escaped = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return with_split_metadata(
        spark.read.text(escaped, wholetext=whole_text, recursiveFileLookup=True)
    )


def with_file_names(df: DataFrame, root: str) -> DataFrame:
    """Add ``file_name`` and the chunk number ``piece``, parsed from the URI column ``path``."""
    root = files.absolute_path(df.sparkSession, root).rstrip("/")
    decoded = F.col("decoded")
    prefix = F.lit(f"{root}/")
    relative = (
        F.when(decoded.startswith(prefix), F.substr(decoded, F.length(prefix) + 1))
        .when(decoded == root, F.substring_index(decoded, "/", -1))
        .otherwise(decoded)
    )
    folder, name, chunk = (
        F.regexp_extract("relative", _CHUNK_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    chunked_file_name = F.when(chunk != "", F.concat(folder, percent_decode(name)))
    return (
        df.withColumn("decoded", percent_decode(F.parse_url("path", F.lit("PATH"))))
        .withColumn("relative", relative)
        .withColumn("file_name", F.coalesce(chunked_file_name, "relative"))
        .withColumn("piece", chunk.try_cast("bigint"))
        .drop("decoded", "relative")
    )


@contextmanager
def _pin_split_size(spark: SparkSession) -> Iterator[None]:
    """Make all scans of the same files within the block use the same split boundaries.

    By default Spark sizes splits by the available cores, which change as executors join or leave.
    Its default file open cost of 4 MB is also far too high relative to parsing that much text.
    """
    split_settings = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 128 << 10,
    }
    with _split_size_locks.setdefault(spark, threading.RLock()), with_default_settings(
        spark, split_settings
    ):
        yield


def _split_ranges(index: DataFrame, root: str) -> DataFrame:
    """Return each split's file name, line count, last row id and last line number."""
    totals = index.groupBy(*_SPLIT_KEYS).agg(
        F.max("last_id").alias("last_id"), F.sum("n_lines").alias("n_lines")
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("piece", *_SPLIT_KEYS)
    )
    return with_file_names(totals, root).withColumn("last_no", running_total)


def _assign_line_numbers(df: DataFrame, ranges: DataFrame) -> DataFrame:
    within_split = F.expr("last_id - row_id BETWEEN 0 AND n_lines - 1")
    error_message = "the text files were split differently in their second pass"
    line = F.col("line_text")
    decoded = F.unbase64(F.substr(line, F.lit(2))).cast("string")
    unescaped = F.when(
        F.isnotnull("piece") & line.startswith(_ESCAPE_CHAR), decoded
    ).otherwise(line)
    return (
        df.select(*_SPLIT_KEYS, "row_id", "line_text")
        .join(ranges, _SPLIT_KEYS, "left")
        .where(F.assert_true(within_split, error_message).isNull())
        .withColumn("line_text", unescaped)
        .selectExpr("file_name", "last_no - (last_id - row_id) AS line_no", "line_text")
    )


@contextmanager
def numbered_lines(
    splits: DataFrame, root: str, mark: Column
) -> Iterator[NumberedLines]:
    """Number the lines of each file from 1 without shuffling them.

    ``splits`` is the output of ``with_split_metadata`` for the files under ``root``. The first pass
    counts the lines in each split and keeps those matching ``mark``. The second pass must see the
    same splits, so the lines have to be consumed inside the ``with`` block.
    """
    with _pin_split_size(splits.sparkSession):
        raw = splits.withColumn("row_id", F.monotonically_increasing_id())
        marked_columns = [
            F.when(mark, F.col(name)).alias(name) for name in ("row_id", "line_text")
        ]
        index = stage(
            raw.groupBy(*_SPLIT_KEYS, *marked_columns).agg(
                F.max("row_id").alias("last_id"), F.count("*").alias("n_lines")
            ),
            n_marked=F.count("row_id"),
            marked_bytes=F.expr("coalesce(sum(octet_length(path || line_text)), 0)"),
            several_files=F.min(_source_file_key()) < F.max(_source_file_key()),
        )
        index_df = coalesce_if_tiny(index)
        ranges = index.narrowed(_split_ranges(index_df, root))
        lines, marked = (
            _assign_line_numbers(df, broadcast_if_small(ranges))
            for df in (raw, index_df.where("row_id IS NOT NULL"))
        )
        broadcast_threshold = get_setting(splits.sparkSession, BROADCAST_BYTES)
        can_subdivide = broadcast_threshold and index.facts["several_files"]
        n_groups = (
            math.ceil(ranges.size_bytes / broadcast_threshold) if can_subdivide else 1
        )
        marked_size = index.facts["n_marked"], index.facts["marked_bytes"]
        yield NumberedLines(lines, Sized(marked, *marked_size), n_groups)
