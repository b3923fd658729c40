"""Estimate and correct device clock skew relative to the collector, and detect late arrivals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    zeroifnull,
)

from sensorlake.cluster import prepare_lookup
from sensorlake.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    seconds_between,
)
from sensorlake.operators.fleet import ARRIVAL_ORDER, Fleet, has_valid_clock
from sensorlake.operators.series import OrderedSeries, max_aggregate, sum_aggregate


def select_median_rows(fleet: Fleet) -> DataFrame:
    """Return each sensor's one or two middle readings by clock offset, with its ``reading_count``.

    Ranking avoids Spark's built-in exact median, which holds all of a sensor's values in one task's memory.
    """
    row_count = sum_aggregate(lit(1))
    ranked = fleet.ordered_by("clock_offset", "seq").with_totals(
        fleet.timed, before={"smaller": row_count}, overall={"reading_count": row_count}
    )
    return ranked.filter(
        F.abs(2 * zeroifnull("smaller") + 1 - col("reading_count")) <= 1
    )


def twice_median() -> Column:
    """Return twice the median clock offset, as an aggregate over a sensor's rows from :func:`select_median_rows`."""
    return F.min("clock_offset") + F.max("clock_offset")


def _compute_median_offsets(fleet: Fleet) -> DataFrame:
    return (
        select_median_rows(fleet)
        .groupBy("sensor_id", "reading_count")
        .agg(twice_median().alias("twice_median"))
    )


def estimate_skew(fleet: Fleet, tolerance: timedelta = 30 * SECOND) -> DataFrame:
    """Estimate each sensor's clock skew (positive if ahead), using the median for robustness to buffered deliveries."""
    return _compute_median_offsets(fleet).select(
        "sensor_id",
        "reading_count",
        (col("twice_median") / (2 * to_micros(SECOND))).alias("skew_seconds"),
        (F.abs("twice_median") > 2 * to_micros(tolerance)).alias("out_of_spec"),
    )


def with_corrected_time(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Add each sensor's ``skew_micros``, estimated from all of ``fleet``, and the skew-adjusted ``corrected_time``."""
    skews = _compute_median_offsets(fleet).select(
        "sensor_id", shiftright("twice_median", 1).alias("skew_micros")
    )
    corrected = timestamp_micros(unix_micros("event_time") - col("skew_micros"))
    return df.join(prepare_lookup(skews), "sensor_id").withColumn(
        "corrected_time", corrected
    )


def find_late_arrivals(fleet: Fleet) -> DataFrame:
    """Return readings that arrived after a newer one from the same sensor, with their lateness in seconds."""
    running_max_df = fleet.by_arrival.with_totals(
        fleet.timed.filter(has_valid_clock()),
        before={"newest_seen": max_aggregate(col("event_time"))},
    )
    return running_max_df.filter(col("event_time") < col("newest_seen")).select(
        "seq",
        "sensor_id",
        "event_time",
        "arrival_time",
        "newest_seen",
        seconds_between("event_time", "newest_seen").alias("late_seconds"),
    )


def count_late_by_watermark(
    readings: DataFrame,
    delay_minutes: Sequence[int] = (1, 10, 60, 360, 1440),
    future_tolerance: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count the readings that each candidate watermark delay would treat as late.

    The watermark is shared by all sensors, so the whole feed is processed as one series. Readings timestamped
    ``future_tolerance`` or more after their arrival are excluded, as a stream must do to protect its watermark.
    """
    valid_readings = readings.filter(
        micros_between("arrival_time", "event_time") < to_micros(future_tolerance)
    )
    series = OrderedSeries.of(valid_readings, keys=(), order=ARRIVAL_ORDER)
    running_max_df = series.with_totals(
        valid_readings, before={"newest_seen": max_aggregate(col("event_time"))}
    )
    lateness = micros_between("event_time", "newest_seen")
    candidates = (
        struct(
            lit(delay).alias("delay_minutes"),
            count_if(lateness > to_micros(delay * MINUTE)).alias("late_count"),
        )
        for delay in delay_minutes
    )
    return (
        running_max_df.agg(
            array(*candidates).alias("candidates"), count("*").alias("total_count")
        )
        .select(inline("candidates"), "total_count")
        .withColumn("late_share", try_divide("late_count", "total_count"))
    )
