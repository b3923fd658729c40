"""Decoders for the three wire formats. They perform no validation and never fail on malformed payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    substring_index,
    when,
    zip_with,
)

from sensorlake import schemas
from sensorlake.functions.payloads import (
    NON_FINITE_WORDS,
    SHORT_INFINITIES,
    preserve_json_literals,
    is_json,
    json_body,
    json_type,
    read_json,
    tag_strings,
    decode_utf8,
    nullify_short_infinities,
)
from sensorlake.functions.times import parse_time
from sensorlake.operators.frames import with_columns_evaluated_once, union_all

DEVICE_BRONZE_SCHEMA = (
    f"message_id bigint, received_at timestamp, sensor_id string, {schemas.BRONZE}, humidity double, battery int, "
    "fw string"
)
WIDE_BRONZE_SCHEMA = (
    "wire_format string, sensor_id string, arrival_time timestamp, event_time timestamp, co2_ppm double, "
    "noise_db double, temperature_c double, humidity double, latitude double, longitude double"
)


def with_json(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Add a column with ``text`` parsed as ``data_type``, or null for malformed JSON or a mismatched root type."""
    parsed = with_columns_evaluated_once(df, **{output_col: read_json(text, data_type)})
    return with_columns_evaluated_once(
        parsed, **{output_col: json_body(col(output_col), text)}
    )


def with_exact_text(
    df: DataFrame,
    payload_col: str,
    string_keys: Sequence[str],
    numeric_keys: Sequence[str],
    non_numeric_tokens: Sequence[str] = (*NON_FINITE_WORDS, *SHORT_INFINITIES),
) -> DataFrame:
    """Add ``exact_text``: the payload preprocessed by :func:`preserve_json_literals`, or null if it cannot be JSON."""
    decoded = with_columns_evaluated_once(
        df, exact_text=nullify_short_infinities(decode_utf8(col(payload_col)))
    )
    return with_columns_evaluated_once(
        decoded,
        exact_text=preserve_json_literals(
            col("exact_text"), string_keys, numeric_keys, non_numeric_tokens
        ),
    )


def decode_flat(
    messages: DataFrame,
    passthrough_cols: Sequence[str] = (),
    payload_schema: str = schemas.FLAT_PAYLOAD,
) -> DataFrame:
    """Decode each message into one Bronze row, with ``passthrough_cols`` as the leading columns.

    Missing or wrongly typed fields are null, and all fields are null if ``value`` is not a JSON object. Parsing is
    lenient: all NaN and infinity tokens are accepted, even when quoted, and a floating-point number in a string
    field may be reformatted.
    """
    parsed = with_json(
        messages, "reading", decode_utf8(col("value")), f"struct<{payload_schema}>"
    )
    return parsed.select(*passthrough_cols, "reading.*")


def decode_batch(
    messages: DataFrame, passthrough_cols: Sequence[str] = schemas.MESSAGE_KEY
) -> DataFrame:
    """Explode each message's JSON array into one row per object, with its ``position`` in the original array.

    Numbers in string fields keep their original formatting, and strings are never coerced to numbers.
    """
    prepared = with_exact_text(
        messages, "value", ("sensor_id", "timestamp"), ("temperature", "humidity")
    )
    text = col("exact_text")
    parsed = with_json(
        prepared, "elements", text, f"array<struct<{schemas.BATCH_ELEMENT}>>"
    )
    elements = coalesce("elements", _parse_mixed_array(text))
    return (
        parsed.select(
            *passthrough_cols, posexplode(elements).alias("position", "element")
        )
        .filter(isnotnull("element"))
        .select(
            *passthrough_cols,
            "position",
            "element.sensor_id",
            "element.timestamp",
            col("element.temperature").alias("temperature_c"),
            "element.humidity",
        )
    )


def _parse_mixed_array(text: Column) -> Column:
    """Parse elements individually, as a slower fallback: Spark rejects the whole array if any element is a scalar."""

    def parse_object(element: Column, tagged_element: Column) -> Column:
        return when(
            json_type(tagged_element) == "object",
            from_json(element, schemas.BATCH_ELEMENT),
        )

    elements = from_json(text, "array<string>")
    tagged_elements = from_json(tag_strings(text), "array<string>")
    return when(is_json(text), zip_with(elements, tagged_elements, parse_object))


def decode_nested(
    device_messages: DataFrame,
    passthrough_cols: Sequence[str] = ("message_id", "received_at"),
) -> DataFrame:
    """Decode each device message into one row with Bronze column names.

    A missing sensor id defaults to the topic's last segment. Numbers in string fields keep their original formatting,
    and strings are never coerced to numbers. Besides message columns, ``passthrough_cols`` may include ``is_object``,
    which indicates whether the payload was a JSON object.
    """
    numeric_keys = ("temperature", "humidity", "co2_ppm", "noise_dba", "lat", "lon")
    prepared = with_exact_text(
        device_messages, "payload", ("sensor_id", "timestamp", "fw"), numeric_keys
    )
    parsed = with_json(
        prepared, "sent", col("exact_text"), f"struct<{schemas.NESTED_PAYLOAD}>"
    )
    return parsed.withColumn("is_object", isnotnull("sent")).select(
        *passthrough_cols,
        coalesce("sent.sensor_id", substring_index("topic", "/", -1)).alias(
            "sensor_id"
        ),
        "sent.timestamp",
        "sent.co2_ppm",
        col("sent.noise_dba").alias("noise_db"),
        col("sent.temperature").alias("temperature_c"),
        col("sent.location.lat").alias("latitude"),
        col("sent.location.lon").alias("longitude"),
        "sent.humidity",
        "sent.battery",
        "sent.fw",
    )


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from the device's ``timestamp`` string, or null if it cannot be parsed."""
    return with_columns_evaluated_once(decoded, event_time=parse_time(col("timestamp")))


def to_fleet_readings(device_messages: DataFrame) -> DataFrame:
    """Convert each device message to an unvalidated fleet reading. CO2 is null unless it casts losslessly to int."""
    co2 = col("co2_ppm").try_cast("int")
    return with_event_time(decode_nested(device_messages)).select(
        col("message_id").alias("seq"),
        "sensor_id",
        "event_time",
        col("received_at").alias("arrival_time"),
        col("temperature_c").alias("temperature"),
        "humidity",
        when(co2 == col("co2_ppm"), co2).alias("co2_ppm"),
        col("noise_db").alias("noise_dba"),
        struct(col("latitude").alias("lat"), col("longitude").alias("lon")).alias(
            "location"
        ),
        "battery",
        "fw",
    )


def union_feeds(
    flat_messages: DataFrame, batch_messages: DataFrame, device_messages: DataFrame
) -> DataFrame:
    """Decode and union all three feeds into a common schema. Fields missing from a format are null."""
    readings = union_all(
        decode_flat(flat_messages, ["broker_time", "msg_key"]).withColumns(
            {
                "wire_format": lit("flat"),
                "sensor_id": make_valid_utf8(col("msg_key").cast("string")),
            }
        ),
        decode_batch(batch_messages, ["broker_time"]).withColumn(
            "wire_format", lit("batch")
        ),
        decode_nested(device_messages).withColumn("wire_format", lit("nested")),
    )
    return readings.select(
        "wire_format",
        "sensor_id",
        coalesce("broker_time", "received_at").alias("arrival_time"),
        parse_time(col("timestamp")).alias("event_time"),
        "co2_ppm",
        "noise_db",
        "temperature_c",
        "humidity",
        "latitude",
        "longitude",
    )
