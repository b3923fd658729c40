"""Tables such as Bronze and Silver, with one streaming writer and concurrent readers.

Each table is a plain directory written by Spark's file sink. Batch jobs cannot modify that directory without breaking
the streams that use it. Compaction, backfills and deletes therefore write to the table's *history*, a separate
versioned table, and record which appended files it supersedes. A read unions the history with the files appended since,
based on file modification time. Files moved in with an earlier modification time would be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from sensorlake.cluster import get_backlog_batch_bytes, session_settings
from sensorlake.functions.times import utc_date
from sensorlake.sources import files
from sensorlake.sources.versioned import VersionedTable

DELTA = "delta"
TARGET_FILE_BYTES = 128 * 1024 * 1024
# A maxFilesPerTrigger value that reads all available files, so a load is not split across micro-batches.
ALL_FILES = 2**31 - 1

_STREAM_METADATA_DIR = "_spark_metadata"
_FILE_TIME = "_file_time"
_FILE_NAME = "_file_name"


class FileWatermark(NamedTuple):
    """A high-water mark covering files modified before ``time`` (microseconds), plus ``names`` at exactly that time."""

    time: int
    names: list[str]

    def covers(self) -> Column:
        """Return a predicate matching rows from the covered files. Spark prunes files that such a filter excludes."""
        file_time = col(_FILE_TIME)
        return (file_time < self.time) | (
            (file_time == self.time) & col(_FILE_NAME).isin(self.names)
        )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    file_time = unix_micros("_metadata.file_modification_time")
    return df.select(
        "*", file_time.alias(_FILE_TIME), col("_metadata.file_name").alias(_FILE_NAME)
    )


def _filter_by_file_metadata(df: DataFrame, condition: Column) -> DataFrame:
    return _with_file_metadata(df).filter(condition).drop(_FILE_TIME, _FILE_NAME)


@dataclass(frozen=True)
class Table:
    """A path-based table with a declared schema, in any format that supports streaming reads and writes."""

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        """The column names of the schema."""
        return files.create_empty_df(self.spark, self.schema).columns

    def create(self) -> None:
        """Create an empty table if it does not exist, so that readers can start before the streaming writer."""
        if files.exists(self.spark, self.path):
            return
        self.append(files.create_empty_df(self.spark, self.schema))
        if self.format != DELTA:
            # A reader that finds files but no commit log would also read uncommitted files from then on.
            files.make_folder(self.spark, f"{self.path}/{_STREAM_METADATA_DIR}")

    def append(self, df: DataFrame) -> None:
        """Append rows in batch mode. Only Delta tables support mixing batch and streaming appends."""
        if files.exists(self.spark, f"{self.path}/{_STREAM_METADATA_DIR}"):
            raise ValueError(
                f"{self.path} is filled by a stream, so its readers would never see rows added in batch"
            )
        df.write.format(self.format).mode("append").save(self.path)

    def added_fields(self) -> dict[str, str]:
        """Return the name and type of each column added by :meth:`widen`."""
        schema_files = files.list_names(
            self.spark, f"{self.path}/_added_fields", "[0-9]*.json"
        )
        return (
            files.read_json(self.spark, f"{self.path}/_added_fields/{schema_files[-1]}")
            if schema_files
            else {}
        )

    def widened(self, schema: str) -> str:
        """Return ``schema`` extended with the added columns."""
        return ", ".join(
            [
                schema,
                *(f"`{name}` {dtype}" for name, dtype in self.added_fields().items()),
            ]
        )

    def widen(self, fields: str) -> None:
        """Add columns, given like ``battery int, fw string``, to all later snapshots. Stored rows have null in them.

        No file is rewritten, and streams go on reading the declared columns. Adding a column again changes nothing.
        """
        added = self.added_fields()
        existing = dict(files.create_empty_df(self.spark, self.schema).dtypes) | added
        new = {
            name: dtype
            for name, dtype in files.create_empty_df(self.spark, fields).dtypes
            if existing.get(name) != dtype
        }
        if conflicts := {name.lower() for name in new} & {
            name.lower() for name in existing
        }:
            raise ValueError(
                f"{self.path} already has {sorted(conflicts)}, with another type or spelling"
            )
        if new:
            self.create()
            files.write_json(
                self.spark,
                f"{self.path}/_added_fields/{len(added | new):06d}.json",
                added | new,
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the rows committed so far."""
        return (
            self.spark.read.load(self.path, DELTA)
            if self.format == DELTA
            else self.history().table_rows()
        )

    def history(self) -> BatchSnapshot:
        """Return the current snapshot of the table's history."""
        return BatchSnapshot(self)

    def stream(
        self,
        files_per_batch: int | None = None,
        ignore_missing_files: bool = False,
        checkpoint: str | None = None,
        skip: Column | None = None,
    ) -> DataFrame:
        """Stream the table's existing rows, followed by new appends.

        A backlog is read in micro-batches sized for the cluster, unless ``files_per_batch`` is given. With a
        ``checkpoint``, the query starts from the history snapshot pinned on its first run. Without one, it reads only
        the appended files. Rows matching ``skip`` are excluded; the predicate may use :meth:`FileWatermark.covers`.
        """

        def create_reader(table_format: str) -> DataStreamReader:
            rate_limit = (
                {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
            )
            rate_limit = rate_limit or {
                "maxBytesPerTrigger": get_backlog_batch_bytes(self.spark)
            }
            return self.spark.readStream.format(table_format).options(
                ignoreMissingFiles=ignore_missing_files, **rate_limit
            )

        def resolve_start_position() -> dict | None:
            # A file watermark can only filter appended files, not rows in the history.
            appends_only = skip is not None or files.exists(
                self.spark, f"{checkpoint}/offsets"
            )
            return None if appends_only else self.history().as_start()

        if self.format == DELTA:
            return create_reader(DELTA).load(self.path).select(self.columns)
        df = (
            create_reader(self.format)
            .schema(self.schema)
            .load(files.as_stream_path(self.spark, self.path))
        )
        start = checkpoint and files.load_or_init_json(
            self.spark, f"{checkpoint}/start.json", resolve_start_position
        )
        if not start:
            return df if skip is None else _filter_by_file_metadata(df, ~skip)

        history_df = (
            create_reader("parquet")
            .schema(self.schema)
            .load(start["pattern"], recursiveFileLookup=True)
        )
        df = _with_file_metadata(df).filter(~FileWatermark(*start["mark"]).covers())
        df = df.unionByName(
            history_df.withColumns({_FILE_TIME: lit(-1), _FILE_NAME: lit("")})
        )
        return (df if skip is None else df.filter(~skip)).drop(_FILE_TIME, _FILE_NAME)

    def data_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of each data file in the current snapshot."""
        return self.history().table_files()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> str | None:
        """Rewrite the table into files of about ``target_bytes``, without a shuffle, if that reduces the file count.

        Returns the new directory, which holds the whole table as plain Parquet. If the history is partitioned by date,
        the appended rows are merged into it instead, and no directory is returned. Either way, snapshots switch only
        after the write completes, and streaming readers and writers are unaffected.
        """
        history = self.history()
        watermark = history.mark_now()
        size_configs = (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        )
        with session_settings(self.spark, dict.fromkeys(size_configs, target_bytes)):
            if history.dated_by:
                revision = history.revise(history.dated_by, [])
                return revision.commit(revision.rows)
            file_count, total_bytes = (
                history.table_files(watermark)
                .agg(count("*"), zeroifnull(F.sum("length")))
                .first()
            )
            target_count = max(1, math.ceil(total_bytes / target_bytes))
            return (
                history.replace(
                    history.table_rows(watermark).coalesce(target_count), watermark
                )
                if target_count < file_count
                else None
            )


class BatchSnapshot:
    """A point-in-time view of a table's history, as written by batch jobs. ``notes`` holds their commit metadata."""

    def __init__(self, table: Table):
        self._table = table
        self._schema = table.widened(table.schema)
        self._versions = self._store(None).current()
        self.notes = (
            self._store(None).note(self._versions[-1]) if self._versions else {}
        )
        self.dated_by: str | None = self.notes.get("dated_by")
        self._dates = (
            self._store(None).partitions(self._versions) if self.dated_by else {}
        )

    @property
    def dates(self) -> list[str]:
        """The partition values, if the history is partitioned by date."""
        return list(self._dates)

    def mark_now(self) -> FileWatermark:
        """Return a watermark covering all files appended to the table so far."""
        if self._table.format == DELTA:
            raise ValueError(
                "maintain a Delta table with Delta's own commands, such as OPTIMIZE and DELETE"
            )
        files_by_time = (
            _with_file_metadata(self._listing(self._table.path))
            .groupBy(_FILE_TIME)
            .agg(collect_list(_FILE_NAME))
        )
        return FileWatermark(
            *(files_by_time.orderBy(desc(_FILE_TIME)).first() or (0, []))
        )

    def table_rows(self, up_to: FileWatermark | None = None) -> DataFrame:
        """Return the history's rows and those appended since, optionally bounded by the ``up_to`` watermark."""
        appended_df = self._appended_rows(up_to)
        if not self._versions:
            return appended_df
        return (
            self._store(self.dated_by)
            .read(versions=self._versions)
            .unionByName(appended_df)
        )

    def table_files(self, up_to: FileWatermark | None = None) -> DataFrame:
        """Return the ``path`` and ``length`` of the files read by :meth:`table_rows`."""
        appended_df = self._since(self._listing(self._table.path), up_to)
        history_paths = [f"{self._path}/{folder}" for folder in self._folders()]
        return (
            appended_df.union(self._listing(history_paths))
            if history_paths
            else appended_df
        ).select("path", "length")

    def as_start(self) -> dict | None:
        """Return a stream's start position: the history's glob ``pattern`` and its file watermark, ``mark``."""
        if not self._versions:
            return None
        folders = self._folders() or [self._versions[-1].folder]
        return {
            "pattern": files.build_glob_pattern(self._path, folders),
            "mark": self.notes["covers"],
        }

    def replace(self, df: DataFrame, watermark: FileWatermark) -> str:
        """Overwrite the history with ``df`` in a single unpartitioned directory, and return its path."""
        store = self._store(None)
        store.replace(df, note=self.notes | {"covers": watermark, "dated_by": None})
        return f"{self._path}/{store.current()[-1].folder}"

    def revise(self, date_column: str, dates: Iterable[str] | None) -> Revision:
        """Begin a rewrite of the rows whose ``date_column`` falls on the given UTC dates, or of all rows if ``None``.

        The revision also includes the appended rows and the partitions they fall into. It includes all rows if the
        history is not yet partitioned by ``date_column``.
        """
        store = self._store(date_column)
        watermark = self.mark_now()
        metadata = self.notes | {"covers": watermark, "dated_by": date_column}
        if dates is None or self.dated_by != date_column:
            return Revision(self.table_rows(watermark), store, None, metadata)
        appended_df = self._appended_rows(watermark)
        affected_dates = sorted({*dates, *store.partitions_of(appended_df)})
        return Revision(
            store.read(affected_dates, self._versions).unionByName(appended_df),
            store,
            affected_dates,
            metadata,
        )

    @property
    def _path(self) -> str:
        return f"{self._table.path}/_history"

    def _store(self, date_column: str | None) -> VersionedTable:
        return VersionedTable(
            self._table.spark,
            self._path,
            self._schema,
            utc_date(date_column) if date_column else None,
        )

    def _folders(self) -> list[str]:
        return (
            list(self._dates.values())
            if self.dated_by
            else [version.folder for version in self._versions]
        )

    def _listing(self, paths: str | list[str]) -> DataFrame:
        return self._table.spark.read.load(paths, "binaryFile")

    def _appended_rows(self, up_to: FileWatermark | None) -> DataFrame:
        return self._since(
            self._table.spark.read.load(
                self._table.path, self._table.format, self._schema
            ),
            up_to,
        )

    def _since(self, df: DataFrame, up_to: FileWatermark | None) -> DataFrame:
        if not self._versions:
            return df if up_to is None else _filter_by_file_metadata(df, up_to.covers())
        is_new = ~FileWatermark(*self.notes["covers"]).covers()
        return _filter_by_file_metadata(
            df, is_new if up_to is None else is_new & up_to.covers()
        )


@dataclass(frozen=True)
class Revision:
    """A pending rewrite of a table. ``rows`` holds the rows to be replaced."""

    rows: DataFrame
    _store: VersionedTable
    _dates: list[str] | None
    _notes: dict

    def commit(self, df: DataFrame, **metadata: object) -> None:
        """Atomically replace the revision's rows with ``df`` and add ``metadata`` to the history."""
        if self._dates is None:
            self._store.replace(df, note=self._notes | metadata)
        else:
            self._store.replace_partitions(df, self._dates, note=self._notes | metadata)
