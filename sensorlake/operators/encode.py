"""Encode stored readings as messages for replay. Every result has the ``topic`` and ``value`` columns a sink needs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    floor,
    isnotnull,
    lit,
    max_by,
    nanvl,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from sensorlake import schemas
from sensorlake.cluster import materialize
from sensorlake.functions.times import MINUTE, floor_time, format_iso, format_utc
from sensorlake.operators.decode import decode_nested
from sensorlake.operators.fleet import has_sensor_and_event_time
from sensorlake.operators.series import OrderedSeries, sum_aggregate

DEVICE_TOPIC_PREFIX = "town/sensors/air/"
BATCH_TOPIC = "sensor-batches"


def encode_flat(bronze: DataFrame, topic: str) -> DataFrame:
    """Encode each Bronze row as a flat JSON object, omitting null fields. Rows round-trip exactly."""
    return bronze.select(
        lit(topic).alias("topic"),
        to_json(struct(*schemas.BRONZE_COLUMNS)).alias("value"),
    )


def flatten_device_messages(device_messages: DataFrame, topic: str) -> DataFrame:
    """Convert each nested device message to a flat message, with its sensor id as ``msg_key``.

    Payloads that are not JSON objects pass through byte for byte, so that they can be quarantined downstream.
    """
    flat_payload = to_json(struct(*schemas.BRONZE_COLUMNS)).cast("binary")
    return decode_nested(device_messages, ["payload", "is_object"]).select(
        lit(topic).alias("topic"),
        col("sensor_id").cast("binary").alias("msg_key"),
        when(col("is_object"), flat_payload).otherwise(col("payload")).alias("value"),
    )


def encode_nested(
    fleet_readings: DataFrame, topic_prefix: str = DEVICE_TOPIC_PREFIX
) -> DataFrame:
    """Encode each reading with a non-null sensor id as a device message on that sensor's topic."""
    payload = struct(
        "sensor_id",
        "timestamp",
        "temperature",
        "humidity",
        "co2_ppm",
        "noise_dba",
        "location",
        "battery",
        "fw",
    )
    return (
        fleet_readings.filter(isnotnull("sensor_id"))
        .withColumn("timestamp", format_iso("event_time"))
        .select(
            "seq",
            concat(lit(topic_prefix), "sensor_id").alias("topic"),
            "timestamp",
            to_json(payload).alias("value"),
        )
    )


def encode_batch(
    fleet_readings: DataFrame,
    interval: timedelta = 5 * MINUTE,
    size: int = 65,
    topic: str = BATCH_TOPIC,
) -> DataFrame:
    """Encode each sensor's latest reading per interval into gateway batches of up to ``size``, sorted by sensor id."""
    bucketed = fleet_readings.filter(has_sensor_and_event_time()).withColumn(
        "tick", floor_time("event_time", interval)
    )
    latest_reading = max_by(
        struct("temperature", "humidity"), struct("event_time", "seq")
    )
    snapshots = materialize(
        bucketed.groupBy("tick", "sensor_id").agg(latest_reading.alias("newest"))
    )
    series = OrderedSeries.of(snapshots, keys=["tick"], order=["sensor_id"])
    ranked = series.with_totals(snapshots, before={"earlier": sum_aggregate(lit(1))})
    element = struct(
        "sensor_id",
        format_utc("tick").alias("timestamp"),
        *(
            nanvl(f"newest.{name}", lit(None)).alias(name)
            for name in ("temperature", "humidity")
        ),
    )
    return (
        ranked.groupBy(
            "tick", floor(zeroifnull("earlier") / size).cast("int").alias("batch_no")
        )
        .agg(
            count("*").cast("int").alias("element_count"),
            F.min("sensor_id").alias("first_sensor"),
            F.max("sensor_id").alias("last_sensor"),
            to_json(sort_array(collect_list(element))).alias("value"),
        )
        .withColumn("topic", lit(topic))
    )
