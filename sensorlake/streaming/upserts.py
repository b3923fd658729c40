"""Streaming upserts into tables with one current row per key. Results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    lit,
    max_by,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.functions.times import utc_date
from sensorlake.operators.decode import decode_batch, with_event_time
from sensorlake.operators.fleet import (
    has_valid_clock,
    has_sensor_and_event_time,
    flatten_location,
)
from sensorlake.operators.slicing import key_hash
from sensorlake.sources.versioned import UpsertTable
from sensorlake.streaming.runner import Run, start_upsert_stream

_SEND_ORDER = ("broker_time", *schemas.MESSAGE_KEY, "position")
_UPLOAD_VALUE_COLUMNS = ("temperature_c", "humidity")
_CURRENT_UPLOADS_SCHEMA = (
    "sensor_id string, event_time timestamp, temperature_c double, humidity double, broker_time timestamp, "
    "topic string, partition_id int, msg_offset bigint, position int, times_sent bigint"
)

_STATE_COLUMNS = (
    "event_time",
    "arrival_time",
    "seq",
    "co2_ppm",
    "noise_dba",
    "latitude",
    "longitude",
    "battery",
    "fw",
)
_SENSOR_STATES_SCHEMA = (
    "sensor_id string, event_time timestamp, arrival_time timestamp, seq bigint, co2_ppm int, noise_dba double, "
    "latitude double, longitude double, battery int, fw string, message_count bigint"
)


def _get_latest_uploads(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("event_time", "sensor_id")
        .agg(
            F.max(struct(*_SEND_ORDER, *_UPLOAD_VALUE_COLUMNS)).alias("last"),
            F.sum("times_sent").alias("times_sent"),
        )
        .select("sensor_id", "event_time", "last.*", "times_sent")
    )


def open_uploads_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target of :func:`start_upload_merge`, partitioned by date so that merges rewrite only recent days."""
    return UpsertTable(
        spark,
        path,
        _CURRENT_UPLOADS_SCHEMA,
        _get_latest_uploads,
        partition=utc_date("event_time"),
    )


def start_upload_merge(
    batch_messages: DataFrame, table: UpsertTable, run: Run
) -> StreamingQuery:
    """Upsert the last sent values per sensor and event time from overlapping gateway uploads, and count the sends.

    Each row stores the log position of its values, so an older message read out of order cannot overwrite them.
    """
    readings_df = with_event_time(
        decode_batch(batch_messages, schemas.SOURCE_COLUMNS)
    ).filter(has_sensor_and_event_time())
    updates_df = readings_df.select(
        "sensor_id",
        "event_time",
        *_SEND_ORDER,
        *_UPLOAD_VALUE_COLUMNS,
        lit(1).alias("times_sent"),
    )
    return start_upsert_stream(table, updates_df, run)


def _get_latest_sensor_states(rows: DataFrame) -> DataFrame:
    sort_key = struct(
        "event_time", bitwise_not(unix_micros("arrival_time")), bitwise_not("seq")
    )
    return (
        rows.groupBy(key_hash(["sensor_id"]), "sensor_id")
        .agg(
            max_by(struct(*_STATE_COLUMNS), sort_key).alias("newest"),
            F.sum("message_count").alias("message_count"),
        )
        .select("sensor_id", "newest.*", "message_count")
    )


def sensor_bucket() -> Column:
    """Return the hash bucket used to partition tables with a few rows per sensor."""
    return pmod(xxhash64("sensor_id"), 8)


def sensor_states_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target of :func:`start_state_merge`."""
    return UpsertTable(
        spark, path, _SENSOR_STATES_SCHEMA, _get_latest_sensor_states, sensor_bucket()
    )


def start_state_merge(
    fleet_readings: DataFrame, table: UpsertTable, run: Run
) -> StreamingQuery:
    """Upsert each sensor's latest reading and count its messages.

    Among duplicates, the first to arrive is kept. Readings with an invalid clock are skipped.
    """
    valid_df = flatten_location(
        fleet_readings.filter(has_sensor_and_event_time() & has_valid_clock())
    )
    return start_upsert_stream(
        table,
        valid_df.select("sensor_id", *_STATE_COLUMNS, lit(1).alias("message_count")),
        run,
    )
