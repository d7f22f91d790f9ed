"""Metadata operations on any file system that Spark can access (HDFS, object stores, local).

This module only deletes the uniquely named temporary folders that it creates.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Previous versions of an output are archived in this sibling folder, which Spark's readers skip.
ARCHIVE_FOLDER = "_replaced"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the scheme resolved by the session."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary folder in ``parent`` for staging outputs before they are committed."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def commit_output(spark: SparkSession, draft: str, path: str) -> None:
    """Move the staged output ``draft`` to ``path``, archiving any existing output under ``ARCHIVE_FOLDER``."""
    archive_output(spark, path)
    _move(spark, draft, path)


def archive_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into ``ARCHIVE_FOLDER``."""
    parent, name = posixpath.split(path)
    if exists(spark, path):
        _move(
            spark, path, posixpath.join(parent, ARCHIVE_FOLDER, uuid.uuid4().hex, name)
        )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it to ``path`` only if the write succeeds."""
    path = path.rstrip("/")
    with staging_folder(spark, posixpath.dirname(path) or ".") as staging:
        yield f"{staging}/draft"
        commit_output(spark, f"{staging}/draft", path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, destination = resolve_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(resolve_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically via a temporary file. ``path`` must not already exist."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes_atomically(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
