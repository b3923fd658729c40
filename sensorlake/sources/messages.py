"""Message sources and sinks backed by Kafka or by a broker log archived as Parquet files.

Both sources use the :data:`sensorlake.schemas.MESSAGES` schema, so every job can run on either.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    isnull,
    lit,
    nullif,
    regexp_replace,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sensorlake import schemas
from sensorlake.cluster import prepare_lookup, session_settings
from sensorlake.sources import files
from sensorlake.sources.tables import ALL_FILES, Table
from sensorlake.sources.versioned import VersionedTable

MAIN_TOPIC = "sensor-data"
EARLIEST, LATEST = "earliest", "latest"
MESSAGES_PER_FILE = 25_000

# Default broker address and micro-batch limit, plus consumer timeouts and a fetch size suited to bursty traffic.
LOCAL_BROKER = "localhost:9092"
MESSAGES_PER_BATCH = 200_000
_CONSUMER_OPTIONS = {
    "kafka.session.timeout.ms": "45000",
    "kafka.request.timeout.ms": "60000",
    "kafka.max.poll.interval.ms": "300000",
    "kafka.fetch.max.bytes": "52428800",
}

_SOURCE_FILE_COLUMN = "log_file"
_END_OF_PARTITION = -1
_FIRST_OFFSETS_SCHEMA = "topic string, partition_id int, first_offset bigint"


@dataclass(frozen=True, kw_only=True)
class Subscription:
    """Options for consuming messages from a broker.

    Attributes:
        topics: topic names, as a sequence or comma-separated string; ``None`` for all topics.
        starting: ``"earliest"``, ``"latest"``, a timezone-aware datetime, or JSON offsets such as
            ``{"topic": {"0": 23, "1": -1}}``, where -1 means latest and -2 means earliest. Applies to the
            first run only; later runs resume from the checkpoint.
        messages_per_batch: maximum number of messages per micro-batch; ``None`` for no limit.
        fail_on_data_loss: whether to fail the query when unread messages have expired.
        keep_order: never reorder messages to satisfy the micro-batch limit. Kafka never reorders them regardless.
    """

    topics: str | Sequence[str] | None = MAIN_TOPIC
    starting: str | datetime = EARLIEST
    messages_per_batch: int | None = MESSAGES_PER_BATCH
    fail_on_data_loss: bool = False
    keep_order: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.starting, datetime) and self.starting.tzinfo is None:
            raise ValueError("a starting instant needs a time zone")
        if isinstance(self.starting, str) and self.starting not in (EARLIEST, LATEST):
            if not isinstance(json.loads(self.starting), dict):
                raise ValueError(
                    f"starting offsets must be a JSON object, not {self.starting}"
                )
        if self.messages_per_batch is not None and self.messages_per_batch < 1:
            raise ValueError("a micro-batch must be allowed at least one message")

    @property
    def topic_names(self) -> list[str] | None:
        """The subscribed topics, or ``None`` for all."""
        if isinstance(self.topics, str):
            return [name.strip() for name in self.topics.split(",") if name.strip()]
        return None if self.topics is None else list(self.topics)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns so that its ``timestamp`` does not collide with the payload's."""
    return records.select(
        "topic",
        col("partition").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        col("key").alias("msg_key"),
        "value",
    )


@dataclass(frozen=True)
class KafkaSource(Subscription):
    """Reads messages from a Kafka cluster. Requires Spark's Kafka connector.

    Queries that share a consumer group interfere with each other, so each gets its own unless ``consumer_group`` is set.
    """

    servers: str = LOCAL_BROKER
    consumer_group: str | None = None

    def options(self) -> dict[str, str]:
        """Build the Kafka connector options for this subscription."""
        topics = self.topic_names
        options = {
            "kafka.bootstrap.servers": self.servers,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **(
                {"subscribePattern": ".*"}
                if topics is None
                else {"subscribe": ",".join(topics)}
            ),
            **_CONSUMER_OPTIONS,
        }
        if isinstance(self.starting, datetime):
            options["startingTimestamp"] = str(round(self.starting.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = self.starting
        if self.messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        if self.consumer_group is not None:
            options["kafka.group.id"] = self.consumer_group
        return options

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics. The connector itself stores the starting offsets in ``checkpoint``."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


@dataclass(frozen=True)
class LogSource(Subscription):
    """Reads messages from a broker log archived as a folder of Parquet files.

    Spark assigns whole files to a micro-batch. On each start, this source therefore counts the records in unread files
    and copies oversized files into smaller segments; all others are read in place. A file that arrives while the stream
    is running is read whole and assumed to hold ``messages_per_file`` messages. With ``keep_order``, which watermarked
    jobs require, files are never split and an oversized file gets its own micro-batch.
    """

    path: str
    messages_per_file: int = MESSAGES_PER_FILE

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the log for the subscribed topics."""
        return self._subscribed(self._records(spark)).drop(_SOURCE_FILE_COLUMN)

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics for the query whose checkpoint location is ``checkpoint``."""
        messages = self._subscribed(self._within_limit(spark, checkpoint))

        offsets_table = VersionedTable(
            spark, f"{checkpoint}/first_offsets", _FIRST_OFFSETS_SCHEMA
        )
        if not offsets_table.current():
            if self.starting == EARLIEST or files.exists(
                spark, f"{checkpoint}/metadata"
            ):
                return messages
            offsets_table.replace(self._first_offsets(spark))
        first_offsets = offsets_table.read()
        return (
            messages.join(
                prepare_lookup(first_offsets, at_most=first_offsets.count()),
                ["topic", "partition_id"],
                "left",
            )
            .filter(isnull("first_offset") | (col("msg_offset") >= col("first_offset")))
            .drop("first_offset")
        )

    def _records(self, spark: SparkSession) -> DataFrame:
        return _with_source_file(spark.read.schema(schemas.MESSAGES).parquet(self.path))

    def _within_limit(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Build a rate-limited stream of unsplit log files and segments, giving each half of the micro-batch limit."""
        log = Table(spark, self.path, schemas.MESSAGES)
        skip_missing = not self.fail_on_data_loss
        limit = self.messages_per_batch
        if self.keep_order:
            max_file_rows = limit and _max_record_count(
                _count_unread_records_by_file(self._records(spark), checkpoint)
            )
            return log.stream(
                self._files_per_batch(limit, max_file_rows) if limit else ALL_FILES,
                skip_missing,
            )

        segments = _Segments(spark, f"{checkpoint}/segments")
        max_files, max_segments = (
            self._cut_long_files(segments, checkpoint) if limit else (None, None)
        )
        unsplit_df = _with_source_file(log.stream(max_files, skip_missing)).filter(
            ~col(_SOURCE_FILE_COLUMN).isin(segments.origins)
        )
        return unsplit_df.union(segments.table.stream(max_segments)).drop(
            _SOURCE_FILE_COLUMN
        )

    def _cut_long_files(self, segments: _Segments, checkpoint: str) -> tuple[int, int]:
        """Split oversized unread files and return the maximum numbers of unsplit files and segments per micro-batch."""
        records = self._records(segments.table.spark)
        file_row_budget = self.messages_per_batch // 2
        segment_row_budget = self.messages_per_batch - file_row_budget
        within_budget = col("count") <= file_row_budget
        agg_exprs = F.max(when(within_budget, col("count"))), collect_list(
            when(~within_budget, col(_SOURCE_FILE_COLUMN))
        )
        max_file_rows, oversized_files = (
            _count_unread_records_by_file(records, checkpoint).agg(*agg_exprs).first()
        )
        segments.add(
            self._subscribed(records),
            oversized_files,
            min(self.messages_per_file, segment_row_budget),
        )
        max_segment_rows = (
            _max_record_count(
                _count_unread_records_by_file(segments.table.read(), checkpoint)
            )
            if segments.origins
            else None
        )
        return self._files_per_batch(
            file_row_budget, max_file_rows
        ), self._files_per_batch(segment_row_budget, max_segment_rows)

    def _files_per_batch(self, limit: int, max_file_rows: int | None) -> int:
        return max(1, limit // max(max_file_rows or 0, self.messages_per_file))

    def _subscribed(self, messages: DataFrame) -> DataFrame:
        topics = self.topic_names
        return (
            messages if topics is None else messages.filter(col("topic").isin(topics))
        )

    def _first_offsets(self, spark: SparkSession) -> DataFrame:
        """Resolve the starting offset of each known partition. Partitions added later are read from the beginning."""
        end_offset = F.max("msg_offset") + 1
        if self.starting == LATEST:
            first_offset = end_offset
        elif isinstance(self.starting, datetime):
            first_offset = coalesce(
                F.min(when(col("broker_time") >= self.starting, col("msg_offset"))),
                end_offset,
            )
        else:
            offset_map = from_json(
                lit(self.starting), "map<string, map<string, bigint>>"
            )
            offset = try_element_at(
                try_element_at(offset_map, "topic"), col("partition_id").cast("string")
            )
            first_offset = when(offset == _END_OF_PARTITION, end_offset).otherwise(
                offset
            )
        return (
            self.read(spark)
            .groupBy("topic", "partition_id")
            .agg(first_offset.alias("first_offset"))
        )


def _normalise_file_uri(path_col: str) -> Column:
    """Normalise a file URI to one slash after the scheme, as Spark reports the same file with either one or three."""
    return regexp_replace(path_col, ":/+", ":/")


def _with_source_file(records: DataFrame) -> DataFrame:
    return records.withColumn(
        _SOURCE_FILE_COLUMN, _normalise_file_uri("_metadata.file_path")
    )


def _count_unread_records_by_file(records: DataFrame, checkpoint: str) -> DataFrame:
    """Return the record ``count`` of each file not yet listed in the checkpoint's file source log."""
    spark = records.sparkSession
    counts_by_path = records.select("_metadata.file_path").groupBy("file_path").count()
    record_counts = counts_by_path.select(
        _normalise_file_uri("file_path").alias(_SOURCE_FILE_COLUMN), "count"
    )
    if not files.exists(spark, f"{checkpoint}/sources"):
        return record_counts
    seen_files = spark.read.json(
        f"{checkpoint}/sources", "path string", recursiveFileLookup=True
    )
    return record_counts.join(
        seen_files.select(_normalise_file_uri("path").alias(_SOURCE_FILE_COLUMN)),
        _SOURCE_FILE_COLUMN,
        "left_anti",
    )


def _max_record_count(record_counts: DataFrame) -> int | None:
    return record_counts.agg(F.max("count")).first()[0]


class _Segments:
    """Segment files created by splitting oversized log files. Each message records its source file.

    ``origins`` holds the paths of those log files in memory, as Spark's file source also does.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.table = Table(
            spark,
            f"{folder}/ready/*",
            f"{schemas.MESSAGES}, {_SOURCE_FILE_COLUMN} string",
        )
        self.origins: set[str] = set()
        files.make_folder(spark, f"{folder}/ready")
        if files.list_names(spark, f"{folder}/ready", "*"):
            self.origins = {
                path
                for (path,) in self.table.read()
                .select(_SOURCE_FILE_COLUMN)
                .distinct()
                .collect()
            }

    def add(
        self, records: DataFrame, log_files: Iterable[str], max_records_per_file: int
    ) -> None:
        """Split any of ``log_files`` that have not been split yet and commit their segments atomically."""
        if pending_files := set(log_files) - self.origins:
            write_id = uuid.uuid4().hex
            writer = records.filter(
                col(_SOURCE_FILE_COLUMN).isin(pending_files)
            ).write.option("maxRecordsPerFile", max_records_per_file)
            writer.parquet(f"{self._folder}/drafts/{write_id}")
            files.move(
                self._spark,
                f"{self._folder}/drafts/{write_id}",
                f"{self._folder}/ready/{write_id}",
            )
            self.origins |= pending_files


def _resolve_message_key(messages: DataFrame, default_key: Column) -> Column:
    return (col("msg_key") if "msg_key" in messages.columns else default_key).cast(
        "binary"
    )


@dataclass(frozen=True)
class KafkaSink:
    """Publishes to a single Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    topic: str
    servers: str = LOCAL_BROKER

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9._-]{1,249}", self.topic):
            raise ValueError(f"Kafka allows no topic named {self.topic!r}")

    def records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka connector's schema.

        If there is no ``msg_key`` column, messages from other topics (e.g. device topics) are keyed by source topic.
        """
        key = _resolve_message_key(messages, nullif(col("topic"), lit(self.topic)))
        return messages.select(
            lit(self.topic).alias("topic"),
            key.alias("key"),
            col("value").cast("binary"),
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` to the topic."""
        self.records(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes the messages to the topic."""
        return (
            self.records(messages)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
        )


@dataclass(frozen=True)
class LogSink:
    """Publishes to a folder that a :class:`LogSource` can read. No broker is involved, so offsets are null.

    A folder supports either batch writes or a single streaming writer, but not both.
    """

    path: str
    messages_per_file: int = MESSAGES_PER_FILE

    def records(self, messages: DataFrame) -> DataFrame:
        """Select ``topic``, ``msg_key`` (null if the column is missing) and ``value``."""
        return messages.select(
            "topic",
            _resolve_message_key(messages, lit(None)).alias("msg_key"),
            col("value").cast("binary"),
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the messages to the folder."""
        spark = messages.sparkSession
        with session_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": self.messages_per_file}
        ):
            Table(spark, self.path, schemas.MESSAGES).append(self.records(messages))

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends the messages with exactly-once semantics."""
        writer = self.records(messages).writeStream.format("parquet")
        return writer.options(path=self.path, maxRecordsPerFile=self.messages_per_file)


MessageSource = KafkaSource | LogSource
MessageSink = KafkaSink | LogSink
