"""File system helpers that use the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def claim_path(spark: SparkSession, folder: str, name: str) -> None:
    """Record that ``<folder>/<name>`` is this library's to write, and refuse if it is someone else's.

    Replacing a table must never cost the caller data that just happens to lie under that name.
    """
    marker_path = f"{folder}/_tables/{name}"
    if path_exists(spark, marker_path):
        return
    if path_exists(spark, f"{folder}/{name}"):
        raise FileExistsError(
            f"{folder}/{name} was not written by galewatch; choose another folder"
        )
    ensure_folder(spark, marker_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    temp_path = RUN_TEMP_FOLDERS.new(f"{path}.draft")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    reveal(spark, temp_path, path)
    RUN_TEMP_FOLDERS.add(path)


def reveal(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path. This is atomic if the file system's rename is."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


class TempFolderManager:
    """Generates and tracks unique paths, and only ever deletes tracked paths or their contents."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        return self.add(f"{prefix}-{uuid.uuid4().hex}")

    def add(self, path: str) -> str:
        """Track a path created by this run. The path must not have existed before."""
        self._made.add(path)
        return path

    def remove(self, spark: SparkSession, path: str) -> bool:
        """Delete ``path`` only if it or one of its ancestors is tracked, and return whether it was deleted."""
        if self._made.isdisjoint(
            path.rsplit("/", levels)[0] for levels in range(path.count("/") + 1)
        ):
            return False
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        self._made.discard(path)
        return True


# Tracks the table paths written by this application. Paths written by earlier runs are never deleted.
RUN_TEMP_FOLDERS = TempFolderManager()
