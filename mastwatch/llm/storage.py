"""Direct file I/O from Spark tasks, on any filesystem that Arrow can resolve from a URI."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from mastwatch.sources import files


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded) to an Arrow filesystem and a path within it."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def require_empty(spark: SparkSession, folder: str) -> None:
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; give a new folder")


def open_file(path: str) -> pa.NativeFile:
    """Open an input stream, decompressing it if the file has a compression extension such as ``.gz``."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_stream(fs_path)


def read_file(path: str) -> pa.Buffer:
    """Return the file's contents, memory-mapped on a locally mounted filesystem and downloaded otherwise."""
    filesystem, fs_path = _resolve_path(path)
    with filesystem.open_input_file(fs_path) as source:
        return source.read_buffer()


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is moved to ``path`` on success, so task retries are safe."""
    filesystem, fs_path = _resolve_path(path)
    folder = fs_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as sink:
        yield sink
    filesystem.move(temp_path, fs_path)
