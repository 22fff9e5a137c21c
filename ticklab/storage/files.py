"""Small-file I/O and folder listings for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (resolve_hadoop_path(spark, path) for path in (first, second))
    first_path, second_path = (
        fs.makeQualified(hadoop_path) for fs, hadoop_path in resolved
    )
    return first_path.equals(second_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder that this application wrote."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, without its line terminator."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream_reader = _java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(_java_class(spark, "java.io.BufferedReader")(stream_reader)) as reader:
        return reader.readLine() or ""


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(f"{line}\n", "utf-8"))


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a fully written file or folder to ``target``, which must not exist yet."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, draft)[1], target_path):
        raise OSError(f"could not rename {draft} to {target}")
