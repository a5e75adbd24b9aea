"""Hadoop file system operations that Spark's readers and writers do not expose."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write options that skip the _SUCCESS file, for output whose completion is tracked elsewhere.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as required by a catalog."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches the glob pattern."""
    fs, glob_path = get_fs_and_path(
        spark, re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return len(fs.globStatus(glob_path) or ()) > 0


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    (fs, src_path), (_, dst_path) = get_fs_and_path(spark, source), get_fs_and_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()
