"""Versioned Parquet tables for data that gets overwritten, such as Gold.

Overwriting a Parquet directory in place exposes partial writes to readers and loses the old data in a crash. Each write
therefore goes to a new numbered directory, and readers use the latest directories that Spark has marked as complete.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from sensorlake.cluster import cached
from sensorlake.sources import files

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "none"
_FULL, _PARTIAL = "full", "partial"
_METADATA_FILE = "_note.json"

CombineFn = Callable[[DataFrame], DataFrame]


class Version(NamedTuple):
    """A committed write. ``load`` is the ID of its input load, if the writer provided one."""

    folder: str
    number: int
    replaces_all: bool
    load: str


class VersionedTable:
    """A table with one writer at a time and any number of readers, which always see a complete version.

    ``partition`` is an expression over the table's columns that evaluates to a date or a number. When it is set, a
    write can overwrite individual partitions without rewriting the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._part = (
            None
            if partition is None
            else coalesce(partition.cast("string"), lit(_NULL_PARTITION))
        )
        self._written: list[files.OutputFolder] = []
        self._unused_since: dict[str, float] = {}

    def versions(self) -> list[Version]:
        """Return all committed versions that are still stored, oldest first."""
        return sorted(self._newest_first())

    def current(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first. Superseded versions are not opened."""
        active_versions = []
        for version in self._newest_first():
            active_versions.append(version)
            if version.replaces_all:
                break
        return active_versions[::-1]

    def has_load(self, load: str) -> bool:
        """Return whether the given load has been committed, without opening the directories of other loads."""
        return any(self._newest_first(load))

    def note(self, version: Version) -> dict:
        """Return the commit metadata stored with a version."""
        return files.read_json(
            self.spark, f"{self.path}/{version.folder}/{_METADATA_FILE}", {}
        )

    def read(
        self,
        partitions: Iterable[str] | None = None,
        versions: list[Version] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or ``versions`` from an earlier :meth:`current`, optionally only some partitions.

        Raises ``FileNotFoundError`` if the table was never initialized, so a misspelled path is not read as empty.
        """
        folders = self._folders(self.current() if versions is None else versions)
        if partitions is not None:
            partition_dirs = {f"{_PARTITION_COLUMN}={value}" for value in partitions}
            folders = [
                folder
                for folder in folders
                if folder.rpartition("/")[2] in partition_dirs
            ]
        if folders:
            return self.spark.read.schema(self.schema).parquet(
                *(f"{self.path}/{folder}" for folder in folders)
            )
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return files.create_empty_df(self.spark, self.schema)

    def partitions(self, versions: list[Version]) -> dict[str, str]:
        """Map each partition value in ``versions`` to its directory, relative to the table path."""
        return {
            partition_dir.removeprefix(
                f"{_PARTITION_COLUMN}="
            ): f"{version.folder}/{partition_dir}"
            for version in versions
            for partition_dir in files.list_names(
                self.spark, f"{self.path}/{version.folder}", f"{_PARTITION_COLUMN}=*"
            )
        }

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self._partition()).distinct().collect()]

    def begin(self) -> None:
        """Initialize the table directory so that it can be read before the first write."""
        files.make_folder(self.spark, self.path)

    def create(self) -> None:
        """Write an empty, schema-only first version if the table has no versions yet."""
        if not self.current():
            self._new_folder(_FULL, "").write(
                files.create_empty_df(self.spark, self.schema).write.format("parquet")
            )

    def replace(self, df: DataFrame, load: str = "", note: dict | None = None) -> None:
        """Overwrite the table with ``df``. The metadata in ``note`` is committed atomically with the data."""
        self._write(df, self._new_folder(_FULL, load), note)

    def append(self, df: DataFrame, load: str = "") -> None:
        """Append rows to an unpartitioned table. The write is idempotent when a ``load`` ID is given."""
        if self._part is not None:
            raise ValueError(
                "a partitioned table takes new rows through merge or replace_partitions"
            )
        if not (load and self.has_load(load)):
            self._write(df, self._new_folder(_PARTIAL, load))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        load: str = "",
        note: dict | None = None,
    ) -> None:
        """Overwrite the listed partitions with their rows from ``df``. Those with no matching rows become empty."""
        partitions = list(partitions)
        df = df.filter(self._partition().isin(partitions))
        folder = self._new_folder(_PARTIAL, load)
        for value in partitions:
            files.make_folder(self.spark, f"{folder.path}/{_PARTITION_COLUMN}={value}")
        self._write(df, folder, note)

    def merge(self, changes_df: DataFrame, combine: CombineFn, load: str) -> None:
        """Upsert a load idempotently, rewriting only the affected partitions.

        ``combine`` reduces rows of the table's schema to one per key. It is applied to ``changes_df`` and then to
        the union of that result and the stored rows, so it must not depend on the order of loads.
        """
        self.begin()
        if self.has_load(load):
            return
        with cached(combine(changes_df)) as reduced_df:
            if affected_partitions := self.partitions_of(reduced_df):
                self.replace_partitions(
                    combine(reduced_df.unionByName(self.read(affected_partitions))),
                    affected_partitions,
                    load,
                )

    def expire(self, unused_seconds: float) -> None:
        """Delete versions written by this instance that new snapshots have not referenced for ``unused_seconds``.

        Their load IDs are removed too. This is safe for a stream, which only ever replays its last micro-batch.
        """
        if not (candidates := self._written[:-1]):
            return
        in_use = {folder.partition("/")[0] for folder in self._folders(self.current())}
        now = time.monotonic()
        for folder in candidates:
            if (
                folder.name not in in_use
                and now - self._unused_since.setdefault(folder.name, now)
                >= unused_seconds
            ):
                folder.remove()
                self._written.remove(folder)
                del self._unused_since[folder.name]

    def _newest_first(self, load_filter: str | None = None) -> Iterator[Version]:
        for folder in files.iter_folders_newest_first(
            self.spark, self.path, load_filter or "*"
        ):
            number, _, write_type, load = folder.split("_", 3)
            if load_filter in (None, load) and files.is_finished(
                self.spark, f"{self.path}/{folder}"
            ):
                yield Version(folder, int(number), write_type == _FULL, load)

    def _folders(self, versions: list[Version]) -> list[str]:
        if self._part is None:
            return [version.folder for version in versions]
        return list(self.partitions(versions).values())

    def _partition(self) -> Column:
        if self._part is None:
            raise ValueError("the table has no partitions")
        return self._part

    def _new_folder(self, write_type: str, load: str) -> files.OutputFolder:
        if not re.fullmatch(r"[A-Za-z0-9._-]*", load):
            raise ValueError(
                f"load name {load!r} may hold only letters, digits, '.', '_' and '-'"
            )
        return files.OutputFolder(self.spark, self.path, f"{write_type}_{load}")

    def _write(
        self, df: DataFrame, folder: files.OutputFolder, note: dict | None = None
    ) -> None:
        if note is not None:
            files.write_json(self.spark, f"{folder.path}/{_METADATA_FILE}", note)
        writer = df.write
        if self._part is not None:
            # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
            writer = (
                df.withColumn(_PARTITION_COLUMN, self._part)
                .hint("rebalance", _PARTITION_COLUMN)
                .write.partitionBy(_PARTITION_COLUMN)
            )
        folder.write(writer.format("parquet"))
        self._written.append(folder)


class UpsertTable:
    """A merge-on-read table for frequently updated keys, where write cost is proportional to the changes.

    Each load is reduced by ``combine`` and appended, and readers combine the pending loads with the merged rows. After
    ``merge_after`` loads, they are merged into the affected partitions. See :meth:`VersionedTable.merge`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn,
        partition: Column,
        merge_after: int = 32,
    ):
        self.spark = spark
        self._merged = VersionedTable(spark, path, schema, partition)
        self._changes = VersionedTable(spark, f"{path}/changes", schema)
        self._combine = combine
        self._merge_after = merge_after

    def begin(self) -> None:
        """Initialize the table directory so that it can be read before the first write."""
        self._changes.begin()

    def has_load(self, load: str) -> bool:
        """Return whether the given load has been committed."""
        return self._changes.has_load(load)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows."""
        merged, pending = self._current()
        merged_df = self._merged.read(versions=merged)
        if not pending:
            return merged_df
        return self._combine(
            merged_df.unionByName(self._changes.read(versions=pending))
        ).select(merged_df.columns)

    def upsert(self, changes_df: DataFrame, load: str) -> None:
        """Upsert a load idempotently."""
        self._changes.append(self._combine(changes_df), load)
        _, pending = self._current()
        if len(pending) >= self._merge_after:
            self._merged.merge(
                self._changes.read(versions=pending),
                self._combine,
                f"up-to-{pending[-1].number}",
            )
            self._changes.replace(
                files.create_empty_df(self.spark, self._changes.schema)
            )

    def expire(self, unused_seconds: float) -> None:
        """See :meth:`VersionedTable.expire`."""
        self._merged.expire(unused_seconds)
        self._changes.expire(unused_seconds)

    def _current(self) -> tuple[list[Version], list[Version]]:
        """Return the merged versions and pending loads. Loads are listed first so a concurrent merge hides none."""
        changes = self._changes.current()
        merged = self._merged.current()
        merge_match = re.fullmatch(r"up-to-(\d+)", merged[-1].load) if merged else None
        return merged, [
            load
            for load in changes
            if load.load and load.number > (int(merge_match[1]) if merge_match else 0)
        ]
