"""Typed device readings with a sensor id, an event time (device clock) and an arrival time (collector clock)."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from sensorlake.functions.labels import all_of, is_number
from sensorlake.functions.times import DAY, to_micros, micros_between
from sensorlake.operators.series import OrderedSeries
from sensorlake.operators.slicing import KeySample

ARRIVAL_ORDER = ("arrival_time", "seq")
SENSOR_VALUE_COLUMNS = ("temperature", "humidity", "co2_ppm", "noise_dba")


def has_sensor_and_event_time() -> Column:
    """True if both ``sensor_id`` and ``event_time`` are non-null."""
    return isnotnull("sensor_id") & isnotnull("event_time")


def has_all_values() -> Column:
    """True if none of the four sensor values is null or NaN."""
    return all_of(map(is_number, SENSOR_VALUE_COLUMNS))


def has_valid_clock(max_offset: timedelta = DAY) -> Column:
    """False if the event time is more than ``max_offset`` after arrival, which indicates a faulty device clock."""
    return micros_between("arrival_time", "event_time") <= to_micros(max_offset)


def flatten_location(readings: DataFrame) -> DataFrame:
    """Flatten the ``location`` struct into ``latitude`` and ``longitude`` columns."""
    coordinates = {"latitude": col("location.lat"), "longitude": col("location.lon")}
    return readings.withColumns(coordinates).drop("location")


def rename_to_bronze_columns(readings: DataFrame) -> DataFrame:
    """Rename noise and temperature to match the Bronze schema, so that Silver checks and Gold measures apply."""
    return readings.withColumnsRenamed(
        {"noise_dba": "noise_db", "temperature": "temperature_c"}
    )


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the first reading received for each sensor and event time, and add the number of ``copies``.

    Partial aggregation removes duplicates before the shuffle, so a heavily redelivered reading causes no skew.
    Event time is the first grouping key because Spark sorts numbers much faster than ids with a common prefix.
    """
    value_cols = (*SENSOR_VALUE_COLUMNS, "latitude", "longitude", "battery", "fw")
    # With the arrival columns first, the struct is its own sort key. ``min_by`` would shuffle those columns twice.
    first_arrival = F.min(struct(*ARRIVAL_ORDER, *value_cols))
    return (
        flatten_location(readings.filter(has_sensor_and_event_time()))
        .groupBy("event_time", "sensor_id")
        .agg(first_arrival.alias("first"), count("*").alias("copies"))
        .select(
            "sensor_id",
            "event_time",
            *(f"first.{name}" for name in ("seq", "arrival_time", *value_cols)),
            "copies",
        )
    )


class Fleet:
    """A table of fleet readings, with the per-sensor orderings used by the detectors.

    ``timed`` holds the readings with a non-null sensor id and event time, plus their ``clock_offset``: event time
    minus arrival time in microseconds. It is sampled for hot keys on first use, and all detectors that share the
    instance reuse that sample.
    """

    def __init__(self, readings: DataFrame):
        self.readings = readings
        offset = micros_between("arrival_time", "event_time")
        self.timed = flatten_location(
            readings.filter(has_sensor_and_event_time())
        ).withColumn("clock_offset", offset)

    @cached_property
    def _sample(self) -> KeySample:
        return KeySample(
            self.timed, ["sensor_id"], ["event_time", "clock_offset", *ARRIVAL_ORDER]
        )

    def ordered_by(self, *order: str) -> OrderedSeries:
        """Return a per-sensor series ordered by any of event time, arrival time, clock offset and sequence number."""
        return OrderedSeries.from_sample(self._sample, *order)

    @cached_property
    def by_event_time(self) -> OrderedSeries:
        """The per-sensor series in event time order."""
        return self.ordered_by("event_time")

    @cached_property
    def by_arrival(self) -> OrderedSeries:
        """The per-sensor series in arrival order."""
        return self.ordered_by(*ARRIVAL_ORDER)

    @cached_property
    def first_copies(self) -> DataFrame:
        """The deduplicated ``timed`` readings, already shuffled and sorted for :attr:`by_event_time`."""
        return self.by_event_time.first_at_each_place(self.timed, *ARRIVAL_ORDER)
