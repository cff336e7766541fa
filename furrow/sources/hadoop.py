"""Hadoop FileSystem helpers for any storage Spark can read: local, HDFS or object store."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape(location: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match ``pattern``; empty if the folder is missing."""
    filesystem, path = resolve(spark, f"{escape(folder)}/{pattern}")
    statuses = filesystem.globStatus(path) or []
    if len(statuses) < 4:
        return [status.getPath().toString() for status in statuses]
    # Each path would cost several JVM round trips, so fetch larger results as a single string.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    filesystem, path = resolve(spark, folder)
    filesystem.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI as Spark resolves it, such as ``hdfs://host/scenes``."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def get_content_summary(spark: SparkSession, location: str) -> ContentSummary:
    """Return the file count and total size of a file, or of all files under a folder."""
    filesystem, path = resolve(spark, location)
    summary = filesystem.getContentSummary(path)
    return ContentSummary(summary.getFileCount(), summary.getLength())
