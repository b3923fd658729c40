"""Deduplicate redelivered messages in a stream of fleet readings."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from sensorlake.streaming.timeliness import duration_text

_READING_KEY = ["sensor_id", "event_time"]
_NUM_SALT_BUCKETS = 4096


def deduplicate_stream(readings: DataFrame, delay: timedelta) -> DataFrame:
    """Deduplicate by sensor and event time, with a watermark of ``delay`` that evicts old keys and drops late rows."""
    return (
        deduplicate_arrow_batches(readings)
        .withWatermark("event_time", duration_text(delay))
        .dropDuplicates(_READING_KEY)
    )


def deduplicate_stream_counting_late(
    readings: DataFrame, delay: timedelta
) -> DataFrame:
    """Like :func:`deduplicate_stream`, but every row reaches the watermark, so Spark's late row count is exact.

    A salted first pass spreads heavily duplicated keys across all tasks, at the cost of twice the state.
    """
    salt = pmod(xxhash64("seq"), _NUM_SALT_BUCKETS)
    salted_df = readings.withWatermark("event_time", duration_text(delay)).withColumn(
        "salt", salt
    )
    return (
        salted_df.dropDuplicates([*_READING_KEY, "salt"])
        .drop("salt")
        .dropDuplicates(_READING_KEY)
    )


def deduplicate_arrow_batches(readings: DataFrame) -> DataFrame:
    """Remove duplicates within each Arrow batch, without a shuffle.

    Spark's streaming ``dropDuplicates`` does not deduplicate before the shuffle, so a device that keeps resending one
    reading would send all its traffic to a single task.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(_READING_KEY)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(_READING_KEY, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return readings.mapInArrow(keep_first_per_key, readings.schema)
