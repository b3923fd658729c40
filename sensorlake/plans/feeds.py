"""Queries on raw messages: decoding, replay, validation and broker log audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake import schemas
from sensorlake.cluster import materialize, new_scratch_path
from sensorlake.functions.payloads import NON_FINITE_WORDS
from sensorlake.jobs.device_feed import DeviceFeed
from sensorlake.jobs.quarantine import Quarantine
from sensorlake.operators import broker, decode, encode
from sensorlake.operators.fleet import SENSOR_VALUE_COLUMNS, flatten_location
from sensorlake.plans import sql
from sensorlake.plans.inputs import open_broker_log
from sensorlake.sources.captures import open_capture, load
from sensorlake.sources.messages import MAIN_TOPIC, LogSink, LogSource, MessageSink
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.devices import start_bridge, start_fleet_readings
from sensorlake.streaming.runner import Run, await_queries


def _create_log_sink(spark: SparkSession) -> LogSink:
    return LogSink(new_scratch_path(spark, "published"))


def decode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the gateways' array messages into one typed row per reading."""
    return decode.decode_batch(load(spark, data_dir, "batch_messages"))


DECODE_BATCHES_SQL = (
    f"WITH {sql.ELEMENTS_CTE} SELECT * EXCLUDE (broker_time) FROM elements"
)


def decode_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode nested device messages into the Bronze columns plus sensor id, humidity, battery and firmware."""
    return decode.decode_nested(load(spark, data_dir, "device_messages"))


DECODE_DEVICE_MESSAGES_SQL = f"WITH {sql.DEVICE_BRONZE_CTE} SELECT * FROM device_bronze"


def unify_wire_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of the flat, batch and nested feeds to one wide Bronze table."""
    table = VersionedTable(
        spark, new_scratch_path(spark, "wide-bronze"), decode.WIDE_BRONZE_SCHEMA
    )
    flat = open_broker_log(spark, data_dir).read(spark)
    table.replace(
        decode.union_feeds(
            flat,
            load(spark, data_dir, "batch_messages"),
            load(spark, data_dir, "device_messages"),
        )
    )
    return table.read()


UNIFY_WIRE_FORMATS_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.ELEMENTS_CTE}, {sql.DEVICE_BRONZE_CTE}
SELECT wire_format, sensor_id, coalesce(broker_time, received_at) AS arrival_time,
    {sql.parse_timestamp('"timestamp"')} AS event_time, co2_ppm, noise_db, temperature_c, humidity, latitude, longitude
FROM (SELECT 'flat' AS wire_format, decode(msg_key) AS sensor_id, * FROM main_feed
    UNION ALL BY NAME SELECT 'batch' AS wire_format, * FROM elements
    UNION ALL BY NAME SELECT 'nested' AS wire_format, * FROM device_bronze)
"""


def device_messages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, deduplicate and clean the nested device feed into dedicated tables, and return its Gold table."""
    feed = DeviceFeed(spark, new_scratch_path(spark, "device-feed"))
    feed.build(load(spark, data_dir, "device_messages"))
    return feed.gold.read()


DEVICE_MESSAGES_TO_GOLD_SQL = f"""
WITH {sql.DEVICE_BRONZE_CTE},
first_deliveries AS (
    SELECT * FROM (SELECT *, {sql.parse_timestamp('"timestamp"')} AS instant FROM device_bronze)
    QUALIFY instant IS NULL
        OR row_number() OVER (PARTITION BY sensor_id, instant ORDER BY received_at, message_id) = 1),
{sql.layer_ctes("first_deliveries")}
SELECT * FROM gold
"""


def stream_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream nested device messages into a fleet readings table, and return it with the location flattened."""
    base_path = new_scratch_path(spark, "fleet-readings")
    table = Table(spark, f"{base_path}/table", schemas.FLEET_READINGS)
    run = Run(f"{base_path}/checkpoint")
    await_queries(
        start_fleet_readings(
            open_capture(spark, data_dir, "device_messages").stream(), table, run
        )
    )
    metadata_columns = ("seq", "sensor_id", "event_time", "arrival_time")
    return flatten_location(table.read()).select(
        *metadata_columns,
        *SENSOR_VALUE_COLUMNS,
        "latitude",
        "longitude",
        "battery",
        "fw",
    )


STREAM_DEVICE_READINGS_SQL = f"""
WITH {sql.DEVICE_BRONZE_CTE}
SELECT message_id AS seq, sensor_id, {sql.parse_timestamp('"timestamp"')} AS event_time, received_at AS arrival_time,
    temperature_c AS temperature, humidity,
    CASE WHEN co2_ppm = floor(co2_ppm) THEN try_cast(co2_ppm AS INT) END AS co2_ppm,
    noise_db AS noise_dba, latitude, longitude, battery, fw
FROM device_bronze
"""


def bridge_device_feed(
    spark: SparkSession, data_dir: str, *, topic: str = MAIN_TOPIC
) -> DataFrame:
    """Forward device messages to one topic as keyed flat messages, and read them back with the ingest decoder."""
    sink = _create_log_sink(spark)
    run = Run(new_scratch_path(spark, "bridge-checkpoint"))
    await_queries(
        start_bridge(
            open_capture(spark, data_dir, "device_messages").stream(), sink, run, topic
        )
    )
    published = (
        LogSource(sink.path, topics=None)
        .read(spark)
        .withColumn("sensor_id", col("msg_key").cast("string"))
    )
    return decode.decode_flat(published, ["topic", "sensor_id"])


BRIDGE_DEVICE_FEED_SQL = f"""
WITH {sql.DEVICE_BRONZE_CTE}
SELECT 'sensor-data' AS topic, sensor_id, "timestamp", {", ".join(schemas.MEASURED_COLUMNS)} FROM device_bronze
"""


def replay_flat_messages(
    spark: SparkSession, data_dir: str, *, sink: LogSink | None = None
) -> DataFrame:
    """Publish Bronze as flat JSON messages, read them back, and return each payload with its decoded columns."""
    sink = sink or _create_log_sink(spark)
    sink.publish(
        encode.encode_flat(load(spark, data_dir, "bronze_readings"), MAIN_TOPIC)
    )
    return decode.decode_flat(
        LogSource(sink.path).read(spark).select(col("value").cast("string")), ["value"]
    )


def replay_device_messages(
    spark: SparkSession, data_dir: str, *, sink: MessageSink | None = None
) -> DataFrame:
    """Publish fleet readings as nested device messages on per-sensor topics, and return the messages."""
    messages = encode.encode_nested(load(spark, data_dir, "fleet_readings"))
    (sink or _create_log_sink(spark)).publish(messages)
    return messages.withColumnRenamed("value", "payload")


def replay_batch_messages(
    spark: SparkSession, data_dir: str, *, sink: MessageSink | None = None
) -> DataFrame:
    """Publish five-minute fleet snapshots as array messages of 65 readings, and return the messages."""
    messages = materialize(encode.encode_batch(load(spark, data_dir, "fleet_readings")))
    (sink or _create_log_sink(spark)).publish(messages)
    return messages.drop("topic")


def _populate_quarantine(spark: SparkSession, data_dir: str) -> Quarantine:
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.admit(open_broker_log(spark, data_dir).read(spark), load="capture")
    return quarantine


_WRONG_TYPE = " OR ".join(
    f"json_type(doc, '$.{name}') <> 'NULL' AND {sql.json_number('doc', name, NON_FINITE_WORDS)} IS NULL"
    for name in schemas.MEASURED_COLUMNS
)
_JUDGED = f"""{sql.DECODED_CTE},
judged AS (
    SELECT *, {sql.parse_timestamp('"timestamp"')} AS instant, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN {_WRONG_TYPE} OR json_type(doc, '$.timestamp') NOT IN ('NULL', 'VARCHAR') THEN 'type_mismatch'
        WHEN "timestamp" IS NOT NULL AND instant IS NULL THEN 'bad_timestamp'
        WHEN "timestamp" IS NULL OR NOT ({sql.IS_COMPLETE}) THEN 'missing_field'
        WHEN {sql.IS_VALID} THEN 'valid' ELSE 'out_of_range' END AS status
    FROM main_feed)"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the main topic's messages to a valid or a quarantine table, and return each stored validation status."""
    return (
        _populate_quarantine(spark, data_dir)
        .statuses()
        .select("partition_id", "msg_offset", "status", "byte_count")
    )


QUARANTINE_MESSAGES_SQL = f"""
WITH {_JUDGED} SELECT partition_id, msg_offset, status, octet_length(value)::INT AS byte_count FROM judged
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, release and return quarantined messages whose only errors are quoted numbers or nested field names."""
    quarantine = _populate_quarantine(spark, data_dir)
    quarantine.release_repairable()
    old_status = col("repaired_from").alias("old_status")
    return quarantine.released().select(
        "partition_id", "msg_offset", old_status, *schemas.BRONZE_COLUMNS
    )


def _repaired_column_sql(name: str, fallback_path: str) -> str:
    def parse_number(path: str) -> str:
        quoted = rf"regexp_extract(doc ->> '$.{path}', '^-?[0-9]+(\.[0-9]+)?$')"
        return f"coalesce({sql.json_number('doc', path, NON_FINITE_WORDS)}, try_cast({quoted} AS DOUBLE))"

    return f"CASE WHEN (doc ->> '$.{name}') IS NULL THEN {parse_number(fallback_path)} ELSE {parse_number(name)} END AS {name}"


QUARANTINE_REPAIR_SQL = f"""
WITH {_JUDGED}
SELECT * FROM (
    SELECT partition_id, msg_offset, status AS old_status, "timestamp", {_repaired_column_sql("co2_ppm", "co2_ppm")},
        {_repaired_column_sql("noise_db", "noise_dba")}, {_repaired_column_sql("temperature_c", "temperature")},
        {_repaired_column_sql("latitude", "location.lat")}, {_repaired_column_sql("longitude", "location.lon")}
    FROM judged WHERE status <> 'valid' AND instant IS NOT NULL)
WHERE {sql.IS_VALID}
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of broker offsets that were skipped during ingestion."""
    return broker.find_missing_offsets(load(spark, data_dir, "broker_messages"))


OFFSET_GAPS_SQL = f"""
SELECT topic, partition_id, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count, {sql.to_utc("lag(broker_time) OVER w")} AS time_before,
    {sql.to_utc("broker_time")} AS time_after
FROM broker_messages WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset) QUALIFY missing_count > 0
"""


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a topic was idle for over an hour, which Gold's hour-of-day aggregates cannot show."""
    return broker.find_idle_periods(load(spark, data_dir, "broker_messages"))


TOPIC_SILENCES_SQL = f"""
SELECT topic, last_seen, lead(last_seen) OVER (PARTITION BY topic ORDER BY last_seen) AS resumed_at,
    {sql.micros_between("last_seen", "resumed_at")} / 1e6 AS silent_seconds
FROM (SELECT topic, {sql.to_utc("broker_time")} AS last_seen FROM broker_messages) QUALIFY silent_seconds > 3600
"""


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate messages per topic and day. Bronze, Silver and Gold do not deduplicate them."""
    return broker.count_duplicates(load(spark, data_dir, "broker_messages"))


RESENT_MESSAGES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT topic, arrival_date, count(DISTINCT (msg_key, value)) AS reading_count,
    count(*) - reading_count AS surplus_count, surplus_count / count(*) AS surplus_share
FROM (
    SELECT *, (min(broker_time) OVER (PARTITION BY topic, msg_key, value))::DATE AS arrival_date
    FROM decoded WHERE {sql.parse_timestamp('"timestamp"')} IS NOT NULL)
GROUP BY topic, arrival_date
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's JSON keys and value types for schema drift, with counts and first and last seen times."""
    return broker.profile_fields(load(spark, data_dir, "broker_messages"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {sql.DECODED_CTE},
members AS (
    SELECT topic, broker_time, m.key AS field, CASE
        WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(m.type) END AS json_type
    FROM (SELECT * FROM decoded WHERE json_type(doc) = 'OBJECT'), json_each(doc) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY topic, partition_id, msg_offset, m.key))
SELECT topic, field, json_type, count(*) AS message_count, min(broker_time) AS first_seen,
    max(broker_time) AS last_seen,
    field = 'timestamp' AND json_type = 'string'
        OR field IN {schemas.MEASURED_COLUMNS} AND json_type = 'number' AS expected
FROM members GROUP BY topic, field, json_type
"""
