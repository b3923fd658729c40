"""File system helpers for tables. They use the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

_SUCCESS = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _iter_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Iterate over the names in a folder that match a glob pattern, in descending order. Names are fetched lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{_escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path) or ()
    return (matches[i].getPath().getName() for i in reversed(range(len(matches))))


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    return sorted(_iter_names_descending(spark, folder, pattern))


def build_glob_pattern(folder: str, paths: Iterable[str]) -> str:
    """Build a glob pattern that matches only the given paths, relative to ``folder``."""
    return f"{_escape_glob(folder)}/{{{','.join(map(_escape_glob, paths))}}}"


def as_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path for a streaming file source. Spark rejects single-file paths, so those are converted to globs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    folder, separator, name = _escape_glob(path).rpartition("/")
    return f"{folder}{separator}{{{name}}}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{uuid.uuid4().hex}-{name}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str, default: object = None):
    """Read a small JSON file, or return ``default`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return default
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def load_or_init_json(spark: SparkSession, path: str, decide: Callable[[], object]):
    """Load a JSON value that persists across restarts, initialising it with ``decide()`` if the file is missing."""
    if not exists(spark, path):
        write_json(spark, path, decide())
    return read_json(spark, path)


def iter_folders_newest_first(
    spark: SparkSession, parent: str, label: str = "*"
) -> Iterator[str]:
    """Iterate over the :class:`OutputFolder` names in ``parent``, newest first, without checking for completion."""
    return _iter_names_descending(spark, parent, f"[0-9]*_*_{label}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether an :class:`OutputFolder` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS}")


class OutputFolder:
    """A uniquely named folder for a single write by this process. Its name sorts after existing output folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        sequence_number = (
            int(next(iter_folders_newest_first(spark, parent), "0").partition("_")[0])
            + 1
        )
        self._spark = spark
        self.name = f"{sequence_number:010d}_{uuid.uuid4().hex[:12]}_{label}"
        self.path = f"{parent}/{self.name}"

    def write(self, writer: DataFrameWriter) -> None:
        """Write data to the folder. Spark adds ``_SUCCESS`` last, so an interrupted write never counts as finished."""
        writer.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).save(self.path)

    def mark_finished(self) -> None:
        """Add the ``_SUCCESS`` marker to a folder that was populated without :meth:`write`."""
        write_json(self._spark, f"{self.path}/{_SUCCESS}", None)

    def remove(self) -> None:
        """Delete the folder recursively. This is the only way tables delete files, so no other data can be removed."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )
