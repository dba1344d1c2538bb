"""Utilities for any Hadoop-compatible filesystem that Spark can read."""

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it does not resolve to a ``file:`` URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def create_exclusively(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file containing ``text``. Return False if it already exists.

    The text is written to a temporary file and then renamed, which fails on a distributed filesystem if the
    target exists. On a locally mounted filesystem a rename would overwrite it, so a hard link is used instead.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, temp_hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(temp_hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))
    try:
        if mounted_path := get_mounted_path(spark, path):
            os.link(get_mounted_path(spark, temp_path), mounted_path)
            return True
        return fs.rename(temp_hadoop_path, _get_filesystem_and_path(spark, path)[1])
    except FileExistsError:
        return False
    finally:
        fs.delete(temp_hadoop_path, False)


def create_temporary(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Like ``create_temporary``, but delete the directory when the context exits."""
    path = create_temporary(spark, parent, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, raising an error if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()
