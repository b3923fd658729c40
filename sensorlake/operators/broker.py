"""Broker log audits: missing offsets, idle periods, duplicates, schema drift and traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    lag,
    lead,
    length,
    map_entries,
    map_keys,
    reverse,
    sha2,
    size,
    unhex,
    when,
    zeroifnull,
)

from sensorlake import schemas
from sensorlake.functions.payloads import (
    mask_values,
    is_json,
    json_type,
    tag_strings,
    untag_key,
    decode_utf8,
    nullify_short_infinities,
)
from sensorlake.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_number,
    seconds_between,
    utc_date,
)
from sensorlake.operators.decode import decode_flat, with_event_time
from sensorlake.operators.frames import with_columns_evaluated_once
from sensorlake.operators.series import OrderedSeries


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset gaps between messages in each partition, which ingestion silently skips."""
    log = messages.select(*schemas.SOURCE_COLUMNS)
    previous_offset = col("offset_before")
    current_offset = col("msg_offset")

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "offset_before": lag("msg_offset").over(window),
            "time_before": lag("broker_time").over(window),
        }

    partitions = OrderedSeries.of(
        log, keys=["topic", "partition_id"], order=["msg_offset"]
    )
    return partitions.with_neighbours(
        log, 1, build_lag_columns, keep=current_offset - previous_offset > 1
    ).select(
        "topic",
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        "time_before",
        col("broker_time").alias("time_after"),
    )


def find_idle_periods(
    messages: DataFrame, idle_threshold: timedelta = HOUR
) -> DataFrame:
    """Return gaps longer than ``idle_threshold`` between a topic's consecutive messages, across all partitions.

    No such gap fits inside a time bucket of width ``idle_threshold``, so each bucket is reduced to its first and last
    arrival. The row count per topic is then bounded by the time span, regardless of message volume.
    """
    buckets = messages.groupBy(
        "topic", period_number("broker_time", idle_threshold)
    ).agg(
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    resumed_at = lead("first_seen").over(
        Window.partitionBy("topic").orderBy("first_seen")
    )
    return (
        buckets.select("topic", "last_seen", resumed_at.alias("resumed_at"))
        .filter(micros_between("last_seen", "resumed_at") > to_micros(idle_threshold))
        .withColumn("silent_seconds", seconds_between("last_seen", "resumed_at"))
    )


def count_duplicates(messages: DataFrame) -> DataFrame:
    """Count distinct readings and duplicate messages per topic and date of first arrival.

    Duplicates have the same key and payload bytes. Only messages with a parseable timestamp count, since unrelated
    malformed payloads are often identical. Payloads are hashed and partially aggregated before the shuffle.
    """
    timestamped = with_event_time(decode_flat(messages, messages.columns)).filter(
        isnotnull("event_time")
    )
    readings = timestamped.groupBy("topic", "msg_key", unhex(sha2("value", 256))).agg(
        count("*").alias("copies"), F.min("broker_time").alias("first_time")
    )
    return (
        readings.groupBy("topic", utc_date("first_time").alias("arrival_date"))
        .agg(
            count("*").alias("reading_count"),
            F.sum(col("copies") - 1).alias("surplus_count"),
        )
        .withColumn(
            "surplus_share",
            col("surplus_count") / (col("reading_count") + col("surplus_count")),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type per topic: message count, time span and whether it fits the schema.

    Messages that differ only in their scalar values are aggregated first, so each layout is parsed only once.
    """
    layouts = messages.groupBy(
        "topic", mask_values(decode_utf8(col("value"))).alias("layout")
    ).agg(
        count("*").alias("message_count"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    layout = col("layout")
    field = col("field")
    actual_type = col("json_type")
    is_valid_json = is_json(nullify_short_infinities(layout))
    members = from_json(when(is_valid_json, tag_strings(layout)), "map<string, string>")
    expected_type = when(field == "timestamp", "string").when(
        field.isin(*schemas.MEASURED_COLUMNS), "number"
    )
    return (
        with_columns_evaluated_once(layouts, members=members)
        .select("*", inline(_deduplicate_keys(col("members"))))
        .groupBy(
            "topic",
            untag_key(col("key")).alias("field"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", actual_type.eqNullSafe(expected_type))
    )


def _deduplicate_keys(members: Column) -> Column:
    """Return the last map entry for each key, matching other JSON parsers. Spark itself retains duplicate keys."""
    entries = map_entries(members)
    keys = map_keys(members)
    deduplicated = F.filter(
        reverse(entries),
        lambda entry, i: array_position(reverse(keys), entry["key"]) == i + 1,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def summarise_traffic(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the message count, total payload bytes and time span per group."""
    return messages.groupBy(*keys).agg(
        count("*").alias("message_count"),
        zeroifnull(F.sum(length("value"))).alias("byte_count"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
    )
