"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match the glob ``pattern``."""
    fs, hadoop_path = _open(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` matching the glob ``pattern``; empty if the folder is absent."""
    return [
        posixpath.basename(path) for path in glob_paths(spark, f"{folder}/{pattern}")
    ]


def sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each file at or below ``path``, listing files lazily."""
    fs, hadoop_path = _open(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        yield statuses.next().getLen()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders, unless the file already exists."""
    fs, hadoop_path = _open(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, creating parent folders. Fail if the file already exists."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its filesystem scheme, for Spark APIs that would assume it is local."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same filesystem."""
    fs, hadoop_path = _open(spark, source)
    if not fs.rename(hadoop_path, _open(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, seconds: int) -> None:
    """Set a file's modification time in epoch seconds, if the filesystem supports it."""
    fs, hadoop_path = _open(spark, path)
    fs.setTimes(hadoop_path, 1000 * seconds, -1)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{name}"
    fs, hadoop_path = _open(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a new folder in ``parent`` that is deleted when the ``with`` block exits."""
    path = make_temporary_folder(spark, parent, name)
    fs, hadoop_path = _open(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
