"""Shared CTEs and expressions for the DuckDB versions of the queries. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Sequence

from sensorlake.functions.payloads import NON_FINITE_WORDS, SHORT_INFINITIES
from sensorlake.schemas import MEASURED_COLUMNS


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a stored timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def micros_between(start: str, end: str) -> str:
    """Return SQL for ``end`` minus ``start`` in microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 string as timezone-naive UTC, yielding NULL if it is invalid."""
    date = r"\d{4}-\d\d-\d\d"
    time = r"[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
    return rf"""CASE
        WHEN regexp_full_match(trim({text}), '{date}({time})?') THEN try_cast(trim({text}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({text}), '{date}{time}(Z|[+-]\d\d(:?\d\d)?)')
            THEN {to_utc(f"try_cast(trim({text}) AS TIMESTAMPTZ)")} END"""


def parse_json(payload: str) -> str:
    """Return SQL that parses a binary payload as JSON, yielding NULL if it is malformed."""
    return f"try_cast(try(decode({payload})) AS JSON)"


def json_number(document: str, path: str, allowed_strings: Sequence[str] = ()) -> str:
    """Return SQL for the number at a JSON path, or NULL. Strings are cast only if listed in ``allowed_strings``."""
    text = f"json_extract_string({document}, '$.{path}')"
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR list_contains({list(allowed_strings)}::VARCHAR[], {text}) THEN try_cast({text} AS DOUBLE) END"""


# Exclude NaN explicitly: Parquet statistics omit it, and DuckDB skips predicates that the statistics appear to satisfy.
CO2_IN_RANGE = "isfinite(co2_ppm) AND co2_ppm > 0 AND co2_ppm < 10000"
NOISE_IN_RANGE = "isfinite(noise_db) AND noise_db > 10 AND noise_db < 150"
IS_COMPLETE = " AND ".join(
    f"coalesce(NOT isnan({name}), false)" for name in MEASURED_COLUMNS
)
IS_VALID = f"{IS_COMPLETE} AND {CO2_IN_RANGE} AND {NOISE_IN_RANGE}"
HAS_VALID_COORDINATES = (
    "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)
MEASURES = (
    "avg(co2_ppm) AS avg_co2, avg(noise_db) AS avg_noise, count(*) AS record_count"
)
ZONE = """CASE
    WHEN latitude BETWEEN 51.728e0 AND 51.730e0 AND longitude BETWEEN 5.360e0 AND 5.364e0 THEN 'residential'
    WHEN latitude BETWEEN 51.726e0 AND 51.728e0 AND longitude BETWEEN 5.360e0 AND 5.366e0 THEN 'industrial'
    WHEN latitude BETWEEN 51.729e0 AND 51.731e0 AND longitude BETWEEN 5.365e0 AND 5.368e0 THEN 'construction'
    ELSE 'unknown' END"""
CATEGORY = """CASE WHEN co2_ppm < 400 AND noise_db < 50 THEN 'Clean & Quiet'
    WHEN co2_ppm < 800 AND noise_db < 70 THEN 'Moderate' ELSE 'High Impact' END"""


def layer_ctes(bronze: str) -> str:
    """Build the ``silver`` and ``gold`` CTEs from a relation with the Bronze columns."""
    return f"""
silver AS (
    SELECT *, {parse_timestamp('"timestamp"')} AS timestamp_parsed, hour(timestamp_parsed)::INT AS hour,
        CASE WHEN hour BETWEEN 5 AND 11 THEN 'morning' WHEN hour BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
        {CATEGORY} AS pollution_category, {ZONE} AS zone
    FROM {bronze} WHERE {IS_VALID}),
gold AS (SELECT zone, hour, {MEASURES} FROM silver GROUP BY ALL)"""


LAYER_CTES = layer_ctes("bronze_readings")

_ALL_NON_FINITE_LITERALS = (*NON_FINITE_WORDS, *SHORT_INFINITIES)
# Defines ``decoded`` (all broker messages with their JSON ``doc`` and the Bronze columns) and ``main_feed``.
DECODED_CTE = f"""
decoded AS (
    SELECT * REPLACE ({to_utc("broker_time")} AS broker_time), doc ->> '$.timestamp' AS "timestamp",
        {", ".join(f"{json_number('doc', name, _ALL_NON_FINITE_LITERALS)} AS {name}" for name in MEASURED_COLUMNS)}
    FROM (SELECT *, {parse_json("value")} AS doc FROM broker_messages)),
main_feed AS (SELECT * FROM decoded WHERE topic = 'sensor-data')"""

# Defines ``elements``: one row per JSON object in each gateway upload.
ELEMENTS_CTE = f"""
elements AS (
    SELECT topic, partition_id, msg_offset, {to_utc("broker_time")} AS broker_time, e.key::INT AS position,
        e.value ->> '$.sensor_id' AS sensor_id, e.value ->> '$.timestamp' AS "timestamp",
        {json_number("e.value", "temperature")} AS temperature_c, {json_number("e.value", "humidity")} AS humidity
    FROM (SELECT * EXCLUDE (value), {parse_json("value")} AS doc FROM batch_messages WHERE json_type(doc) = 'ARRAY'),
        json_each(doc) e
    WHERE e.type = 'OBJECT')"""

# Defines ``device_bronze``: the decoded device messages.
DEVICE_BRONZE_CTE = f"""
device_bronze AS (
    SELECT message_id, {to_utc("received_at")} AS received_at,
        coalesce(doc ->> '$.sensor_id', string_split(topic, '/')[-1]) AS sensor_id,
        doc ->> '$.timestamp' AS "timestamp", {json_number("doc", "co2_ppm")} AS co2_ppm,
        {json_number("doc", "noise_dba")} AS noise_db, {json_number("doc", "temperature")} AS temperature_c,
        {json_number("doc", "location.lat")} AS latitude, {json_number("doc", "location.lon")} AS longitude,
        {json_number("doc", "humidity")} AS humidity,
        CASE WHEN json_type(doc, '$.battery') LIKE '%BIGINT' THEN try_cast(doc ->> '$.battery' AS INT) END AS battery,
        doc ->> '$.fw' AS fw
    FROM (SELECT *, {parse_json("payload")} AS doc FROM device_messages))"""

# Defines ``fleet`` (with Bronze column aliases), ``timed`` (rows with a non-null sensor ID and event time) and
# ``first_copies`` (``timed`` deduplicated on those two columns, keeping the earliest arrival).
FLEET_CTE = f"""
fleet AS (
    SELECT * REPLACE ({to_utc("event_time")} AS event_time, {to_utc("arrival_time")} AS arrival_time),
        noise_dba AS noise_db, temperature AS temperature_c, location.lat AS latitude, location.lon AS longitude
    FROM fleet_readings),
timed AS (SELECT * FROM fleet WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
first_copies AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY arrival_time, seq) = 1)"""

HAS_ALL_VALUES = "NOT (isnan(temperature) OR isnan(humidity) OR isnan(noise_dba)) AND co2_ppm IS NOT NULL"
VALUES_UNCHANGED = " AND ".join(
    f"{c} = lag({c}) OVER w"
    for c in ("temperature", "humidity", "co2_ppm", "noise_dba")
)


def numbered_runs_cte(
    relation: str, same_run_condition: str, order_by: str = "event_time"
) -> str:
    """Build the ``runs`` CTE, which adds a per-sensor ``run`` number to ``relation`` (gaps and islands).

    Each row starts a new run unless ``same_run_condition`` is true. The condition can reference window ``w``.
    """
    window = f"WINDOW w AS (PARTITION BY sensor_id ORDER BY {order_by})"
    return f"""
runs AS (
    SELECT *, sum(opens) OVER w AS run
    FROM (SELECT *, CASE WHEN {same_run_condition} THEN 0 ELSE 1 END AS opens FROM {relation} {window}) {window})"""
