"""Gold aggregations of Silver. Each uses partial aggregation before the shuffle, so a hot zone causes no skew."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from sensorlake.functions.times import HOUR, local_hour, period_number, period_start
from sensorlake.operators.silver import filter_timestamped


def gold_measures() -> list[Column]:
    """Return the mean CO2, mean noise and record count aggregates. Decibels also use the arithmetic mean."""
    return [
        avg("co2_ppm").alias("avg_co2"),
        avg("noise_db").alias("avg_noise"),
        F.count("*").alias("record_count"),
    ]


def summarise(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the Gold measures grouped by ``keys``."""
    return readings.groupBy(*keys).agg(*gold_measures())


def build_gold(silver: DataFrame) -> DataFrame:
    """Aggregate Silver by zone and UTC hour of day across all dates. Null hours form their own group."""
    return summarise(silver, "zone", "hour")


def summarise_by_local_hour(silver: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate by zone and local hour, so that rush hours line up across a daylight saving change."""
    return summarise(
        silver, "zone", local_hour("timestamp_parsed", time_zone).alias("local_hour")
    )


def summarise_by_window(silver: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Compute the Gold measures per zone and tumbling window, to show trends that hour-of-day aggregation hides."""
    window_number = col("window_number")
    return summarise(
        filter_timestamped(silver),
        "zone",
        period_number("timestamp_parsed", duration).alias("window_number"),
    ).select(
        "zone",
        period_start(window_number, duration).alias("window_start"),
        period_start(window_number + 1, duration).alias("window_end"),
        "avg_co2",
        "avg_noise",
        "record_count",
    )


def totals(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the sums and counts for the Gold measures. Unlike means, these are additive across subsets."""
    sums = (
        F.sum("co2_ppm").alias("co2_sum"),
        F.sum("noise_db").alias("noise_sum"),
        F.count("*").alias("record_count"),
    )
    return readings.groupBy(*keys).agg(*sums)


def gold_measures_from_totals() -> list[Column]:
    """Return aggregates that compute the Gold measures from the output of :func:`totals`."""
    count = F.sum("record_count")
    means = (F.sum("co2_sum") / count).alias("avg_co2"), (
        F.sum("noise_sum") / count
    ).alias("avg_noise")
    return [*means, count.alias("record_count")]
