"""Streaming binary file I/O between tasks and shared storage, for formats that have no Spark writer."""

from __future__ import annotations

import posixpath
import re
import uuid
from typing import Self

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import SparkSession


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    filesystem, output_dir = _hadoop_path(spark, path)
    if (
        filesystem.exists(output_dir)
        and filesystem.listStatusIterator(output_dir).hasNext()
    ):
        raise FileExistsError(f"{path} is not empty")
    filesystem.mkdirs(output_dir)
    return output_dir.toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path using Spark's Hadoop configuration, so every task resolves it to the same location."""
    return _hadoop_path(spark, path)[1].toString()


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(jvm_path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


class AtomicFileWriter:
    """Writes to a hidden temporary file and renames it only once it is complete.

    Readers therefore never see partial output from a failed task. Use as a context manager.
    """

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._path = posixpath.join(self._folder, f".draft-{uuid.uuid4().hex}")
        self._stream = self._system.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )
        self._hash = xxhash.xxh3_64()
        self.size = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._system.delete_file(self._path)

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self._stream.write(data)
        self._hash.update(data)
        self.size += len(data)

    def fingerprint(self) -> str:
        """Return the content hash. Using it in the file name stops a retried task from overwriting different content."""
        return self._hash.hexdigest()

    def publish(self, name: str) -> str:
        """Close the file, rename it to ``name`` and return that name."""
        self._stream.close()
        self._system.move(self._path, posixpath.join(self._folder, name))
        return name
