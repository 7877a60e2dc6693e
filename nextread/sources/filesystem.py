"""File operations that the DataFrame API lacks. As in Spark, the path's URI scheme selects the file system."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def normalize_glob_paths(paths: Iterable[str]) -> list[str]:
    """Deduplicate paths and, if any is a glob, convert them all to globs.

    Spark reads a literal path twice when it is passed alongside a glob.
    """
    unique_paths = list(dict.fromkeys(paths))
    if all(escape_glob(path) == path for path in unique_paths):
        return unique_paths
    return [path.rstrip("/") + "{}" for path in unique_paths]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(directory, SUCCESS_MARKER))


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths under a directory that match a glob, or an empty list if the directory is missing."""
    fs, glob_path = resolve_hadoop_path(
        spark, join_path(escape_glob(directory), pattern)
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def list_committed_ids(spark: SparkSession, directory: str, prefix: str) -> list[int]:
    """Return the IDs of the ``<prefix><id>`` subdirectories that have a ``_SUCCESS`` marker, in ascending order."""
    markers = list_files(spark, directory, f"{prefix}[0-9]*/{SUCCESS_MARKER}")
    return sorted(int(marker.split("/")[-2].removeprefix(prefix)) for marker in markers)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without starting a Spark job, creating parent directories as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
