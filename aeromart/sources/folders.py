"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

_PATH_DELIMITER = "\0"


@cache
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's Path class and configuration. Cached, as the class lookup costs more than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


@cache
def _make_path_joiner(context: SparkContext) -> Callable[[object], str]:
    """Return a function that joins a listing's paths into one string in the JVM, avoiding Py4J calls for each path."""
    stat_to_paths = context._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    to_scala_seq = context._jvm.scala.collection.mutable.ArraySeq.make
    return lambda statuses: to_scala_seq(stat_to_paths(statuses)).mkString(
        _PATH_DELIMITER
    )


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths, such as a relative and an absolute one, are equal once fully qualified."""
    first, second = (
        fs.makeQualified(path)
        for fs, path in (_resolve_path(spark, path_a), _resolve_path(spark, path_b))
    )
    return first.equals(second)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    statuses = fs.globStatus(glob_path)
    return (
        sorted(_make_path_joiner(spark.sparkContext)(statuses).split(_PATH_DELIMITER))
        if statuses
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system. The target must not exist."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/aeromart-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary folder in `parent` that is deleted when the `with` block exits."""
    path = f"{parent}/passing-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
