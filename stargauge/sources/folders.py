"""Folder utilities for any Hadoop-compatible file system."""

from collections.abc import Callable
from itertools import count
from posixpath import join

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, _SUCCESS_MARKER))


def mark_write_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker, which Spark's own writers omit on some clusters."""
    file_system, marker_path = resolve_hadoop_path(spark, join(folder, _SUCCESS_MARKER))
    file_system.createNewFile(marker_path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> str:
    """Write idempotently and return the folder that holds the completed output.

    Calls ``write_fn(folder)`` unless an earlier attempt completed. The first attempt writes to
    ``path``. Partial output from an interrupted write is left in place, and the next attempt
    writes to ``path.retry-1``, and so on.
    """
    for attempt in count():
        folder = f"{path}.retry-{attempt}" if attempt else path
        if not exists(spark, folder):
            write_fn(folder)
            mark_write_complete(spark, folder)
        if is_write_complete(spark, folder):
            return folder
