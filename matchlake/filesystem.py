"""Path utilities for any file system that Spark is configured to use."""

import re

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with a scheme, as Spark reports it for scanned files."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_entry_with_prefix(spark: SparkSession, folder: str, prefix: str) -> bool:
    """Return whether ``folder`` is a directory with an entry whose name starts with ``prefix``."""
    escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", join(folder, prefix))
    fs, pattern = resolve_path(spark, f"{escaped_prefix}*")
    return bool(fs.globStatus(pattern))


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within a file system. ``target`` must not already exist."""
    fs, source_path = resolve_path(spark, source)
    if not fs.rename(source_path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directory if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)
