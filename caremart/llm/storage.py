"""Shuffle file cleanup for multi-step jobs and filesystem helpers for I/O in Python tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files once its output is written.

    Otherwise the files remain until the next garbage collection, so disk usage grows with each step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def to_absolute_path(path: str) -> str:
    """Return an absolute path or URI that resolves identically in every process."""
    return path if urlsplit(path).scheme else os.path.abspath(path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a mounted path or URI to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(to_absolute_path(path))


def create_folder(path: str) -> None:
    """Create an output directory. It must be absent or empty so that no data is overwritten."""
    filesystem, directory = resolve_filesystem(path)
    if filesystem.get_file_info(fs.FileSelector(directory, allow_not_found=True)):
        raise FileExistsError(f"{path} is not empty")
    filesystem.create_dir(directory)
