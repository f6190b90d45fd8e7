"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. Catalogs resolve relative paths against the warehouse directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, glob_path = resolve_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def delete_own(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only for directories the caller created in this run."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker file to the directory."""
    fs, marker_path = resolve_path(spark, f"{folder}/{_COMPLETE}")
    fs.createNewFile(marker_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the marker written by :func:`mark_complete`."""
    return exists(spark, f"{folder}/{_COMPLETE}")
