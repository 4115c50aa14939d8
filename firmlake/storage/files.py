"""Marker file utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def resolve_path_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for use in Python tasks. Supports shared disks, HDFS, S3 and GCS."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return sizes by name for a directory's entries or a single file, or an empty dict if the path doesn't exist."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return {}
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in hadoop_fs.listStatus(hadoop_path)
    }


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    (hadoop_fs, source_path), (_, target_path) = resolve_path(
        spark, path
    ), resolve_path(spark, target)
    hadoop_fs.mkdirs(target_path.getParent())
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {target}.")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def write_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    write_text_file(spark, f"{path}.unfinished", text)
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    if not hadoop_fs.rename(hadoop_path.suffix(".unfinished"), hadoop_path):
        raise OSError(f"{path} could not be written.")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
