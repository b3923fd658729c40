"""Builders for small input tables. All rows, including malformed messages, are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake import schemas

NAN, INF = float("nan"), float("inf")

# A valid morning reading with low CO2 and noise levels in the residential zone.
SAMPLE_READING = {
    "timestamp": "2025-04-03 08:00:00",
    "co2_ppm": 399.0,
    "noise_db": 49.0,
    "temperature_c": 20.0,
    "latitude": 51.729,
    "longitude": 5.362,
}
RESIDENTIAL_LOCATION = {"lat": 51.729, "lon": 5.362}
INDUSTRIAL_LOCATION = {"lat": 51.727, "lon": 5.362}


def naive_time_at(seconds: float) -> datetime:
    """Return the naive UTC datetime ``seconds`` after the :data:`SAMPLE_READING` timestamp."""
    return datetime(2025, 4, 3, 8) + timedelta(seconds=seconds)


def aware_time_at(seconds: float) -> datetime:
    """Return :func:`naive_time_at` as a timezone-aware UTC datetime."""
    return naive_time_at(seconds).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts. Missing fields are null and naive datetimes are treated as UTC."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def bronze(spark: SparkSession, *changes: dict) -> DataFrame:
    """Build a Bronze DataFrame with one row per dict of overrides to :data:`SAMPLE_READING`."""
    return make_df(
        spark, schemas.BRONZE, (SAMPLE_READING | overrides for overrides in changes)
    )


def make_payload(**changes) -> bytes:
    """Serialize :data:`SAMPLE_READING` with overrides as flat JSON. Fields set to ``...`` are omitted."""
    return json.dumps(
        {
            name: value
            for name, value in (SAMPLE_READING | changes).items()
            if value is not ...
        }
    ).encode()


def make_message(value: bytes | None, offset: int, **changes) -> dict:
    """Build a broker log record, on the main topic unless overridden."""
    record = {
        "topic": "sensor-data",
        "partition_id": 0,
        "msg_offset": offset,
        "broker_time": naive_time_at(0),
        "value": value,
    }
    return record | changes


def messages(spark: SparkSession, *values: bytes | None | dict) -> DataFrame:
    """Build a broker log DataFrame from full records, or from raw payloads at consecutive offsets."""
    records = (
        value if isinstance(value, dict) else make_message(value, offset)
        for offset, value in enumerate(values)
    )
    return make_df(spark, schemas.MESSAGES, records)


def sent(event: float | None, arrival: float | None = None, **changes) -> dict:
    """Build a fleet reading for sensor ``a``. Times are offsets in seconds; arrival time defaults to event time."""
    return {
        "sensor_id": "a",
        "event_time": None if event is None else naive_time_at(event),
        "arrival_time": naive_time_at(event if arrival is None else arrival),
        "temperature": 20.0,
        "humidity": 50.0,
        "co2_ppm": 500,
        "noise_dba": 55.0,
        "location": RESIDENTIAL_LOCATION,
        "battery": 80,
        "fw": "1.0",
    } | changes


def make_fleet_df(
    spark: SparkSession, *readings: dict, first_seq: int = 0
) -> DataFrame:
    """Build a DataFrame of fleet readings, assigning sequence numbers in argument order."""
    return make_df(
        spark,
        schemas.FLEET_READINGS,
        ({"seq": seq} | row for seq, row in enumerate(readings, first_seq)),
    )
