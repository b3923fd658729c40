"""Record progress metrics for each micro-batch of a watermarked stream."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import MINUTE, to_micros, micros_between
from sensorlake.operators.fleet import has_sensor_and_event_time
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.copies import deduplicate_stream_counting_late
from sensorlake.streaming.runner import Run, start_append_stream

_PROGRESS_SCHEMA = (
    "batch_id bigint, input_rows bigint, backlog_rows bigint, watermark timestamp, state_rows bigint, "
    "late_rows_dropped bigint"
)
_INPUT = "input"


def open_progress_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that a :class:`ProgressLog` writes to."""
    return VersionedTable(spark, path, _PROGRESS_SCHEMA)


def start_watched_deduplication(
    fleet_readings: DataFrame,
    table: Table,
    run: Run,
    delay: timedelta = 10 * MINUTE,
    early: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Deduplicate with a standard watermark, dropping rows more than ``delay`` behind the latest event time.

    Readings whose event time is ``early`` or more after their arrival are filtered out, since a single one would
    advance the watermark and make all others late. Every late row counts as dropped, including duplicates.
    """
    observed_df = fleet_readings.observe(_INPUT, count("*").alias("rows"))
    valid_df = observed_df.filter(
        has_sensor_and_event_time()
        & (micros_between("arrival_time", "event_time") < to_micros(early))
    )
    return start_append_stream(
        table, deduplicate_stream_counting_late(valid_df, delay), run, large_state=True
    )


class ProgressLog:
    """Writes one row per micro-batch of a query to a table from :func:`open_progress_table`."""

    def __init__(self, table: VersionedTable):
        self._table = table
        table.begin()
        last_batch_id, rows_read = (
            table.read().agg(F.max("batch_id"), F.sum("input_rows")).first()
        )
        self._last_batch = -1 if last_batch_id is None else last_batch_id
        self._rows_read = rows_read or 0

    def follow(self, query: StreamingQuery, poll_interval_seconds: int = 10) -> None:
        """Record progress until the query terminates. On failure or interruption, stop it and record final progress."""
        try:
            while not query.awaitTermination(poll_interval_seconds):
                self.record(query)
        finally:
            query.stop()
            self.record(query)

    def record(self, query: StreamingQuery, rows_sent: int | None = None) -> None:
        """Append metrics for new micro-batches. Spark retains only the last 100, so call this at least that often.

        The backlog is ``rows_sent``, the total rows produced so far, minus the rows read. Without ``rows_sent``, it
        is the offset lag for Kafka sources and null otherwise.
        """
        entries = []
        for progress in (json.loads(update.json) for update in query.recentProgress):
            if (
                progress["batchId"] <= self._last_batch
                or "addBatch" not in progress["durationMs"]
            ):
                continue
            observed_metrics = progress.get("observedMetrics", {}).get(_INPUT)
            input_rows = (
                observed_metrics["rows"]
                if observed_metrics
                else progress["numInputRows"]
            )
            self._last_batch = progress["batchId"]
            self._rows_read += input_rows
            watermark, state_operators = (
                progress.get("eventTime", {}).get("watermark"),
                progress["stateOperators"],
            )
            entries.append(
                {
                    "batch_id": progress["batchId"],
                    "input_rows": input_rows,
                    "backlog_rows": (
                        get_offset_lag(progress)
                        if rows_sent is None
                        else rows_sent - self._rows_read
                    ),
                    "watermark": watermark and datetime.fromisoformat(watermark),
                    "state_rows": sum(
                        operator["numRowsTotal"] for operator in state_operators
                    ),
                    "late_rows_dropped": sum(
                        operator["numRowsDroppedByWatermark"]
                        for operator in state_operators
                    ),
                }
            )
        if entries:
            self._table.append(
                self._table.spark.createDataFrame(
                    pa.Table.from_pylist(entries), _PROGRESS_SCHEMA
                )
            )


def get_offset_lag(progress: dict) -> int | None:
    """Return the total offset lag of the Kafka sources in a progress report, or ``None`` if there are none."""
    kafka_sources = [
        source
        for source in progress["sources"]
        if source["description"].startswith("Kafka")
    ]
    if not kafka_sources:
        return None
    return sum(
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in kafka_sources
        for topic, partitions in (source["latestOffset"] or {}).items()
        for partition, latest_offset in partitions.items()
    )
