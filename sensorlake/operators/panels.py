"""Queries for the dashboard panels and inspection previews.

Gold has at most 25 rows per configured zone regardless of input size, so it is safe to sort, number and broadcast.
Silver is only ever filtered, projected or aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    isnotnull,
    row_number,
    struct,
    zeroifnull,
)

from sensorlake.operators.frames import with_columns_evaluated_once

PREVIEW_ROWS = 20
ZONE_HOUR_COLUMNS = ("zone", "hour")
MEAN_COLUMNS = ("avg_co2", "avg_noise")
MAP_COLUMNS = (
    "latitude",
    "longitude",
    "zone",
    "pollution_category",
    "co2_ppm",
    "noise_db",
    "timestamp",
)


def filter_by_zones(df: DataFrame, zones: Sequence[str] | None) -> DataFrame:
    """Filter to the selected zones. ``None`` keeps all rows, and an empty selection keeps none."""
    return df if zones is None else df.filter(col("zone").isin(list(zones)))


def get_zone_names(gold: DataFrame) -> DataFrame:
    """Return the distinct zones in Gold."""
    return gold.select("zone").distinct()


def filter_to_gold_zones(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Keep the Silver rows whose zone is already in Gold."""
    return silver.join(broadcast(get_zone_names(gold)), "zone", "left_semi").select(
        *silver.columns
    )


def headline(gold: DataFrame) -> DataFrame:
    """Return one row with the total readings, distinct zones and distinct hours in Gold, or zeros if it is empty."""
    return gold.agg(
        zeroifnull(F.sum("record_count")).alias("total_records"),
        count_distinct("zone").alias("total_zones"),
        count_distinct("hour").alias("total_hours"),
    )


def unpivot_hourly_means(gold: DataFrame) -> DataFrame:
    """Unpivot the two Gold means into ``metric`` and ``mean_value``. Null hours cannot be plotted and are dropped."""
    with_hour = with_columns_evaluated_once(gold, hour=col("hour")).filter(
        isnotnull("hour")
    )
    return with_hour.unpivot(
        list(ZONE_HOUR_COLUMNS), list(MEAN_COLUMNS), "metric", "mean_value"
    )


def build_chart_series(
    gold: DataFrame, zones: Sequence[str] | None = None
) -> DataFrame:
    """Build one line chart series per metric and zone, with points numbered by ascending hour."""
    point_no = row_number().over(Window.partitionBy("metric", "zone").orderBy("hour"))
    return unpivot_hourly_means(filter_by_zones(gold, zones)).select(
        "metric", *ZONE_HOUR_COLUMNS, point_no.alias("point_no"), "mean_value"
    )


def count_readings_by_zone(
    gold: DataFrame, zones: Sequence[str] | None = None
) -> DataFrame:
    """Count readings per zone for the bar chart."""
    return (
        filter_by_zones(gold, zones)
        .groupBy("zone")
        .agg(F.sum("record_count").alias("record_count"))
    )


def build_summary_table(
    gold: DataFrame, zones: Sequence[str] | None = None
) -> DataFrame:
    """Number the selected Gold rows by zone and hour, and add the headline totals of the unfiltered table."""
    totals = headline(gold).select(struct("*")).scalar()
    numbered = _with_row_number(filter_by_zones(gold, zones), ZONE_HOUR_COLUMNS)
    return numbered.withColumn("figures", totals).select(*numbered.columns, "figures.*")


def select_map_readings(
    silver: DataFrame, zones: Sequence[str] | None = None
) -> DataFrame:
    """Select the coordinates, labels and values of the readings in the selected zones."""
    return filter_by_zones(silver, zones).select(*MAP_COLUMNS)


def select_raw_positions(bronze: DataFrame) -> DataFrame:
    """Select the coordinates and timestamp strings exactly as the devices sent them."""
    return bronze.select("latitude", "longitude", "timestamp")


def counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key, in a column named ``count``."""
    return df.groupBy(*keys).count()


def preview_rows(
    df: DataFrame, order: Sequence[str] = (), limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows. With ``order``, use a per-task top-k (nulls first) and add a ``position``."""
    return (
        _with_row_number(df.orderBy(*order).limit(limit), order)
        if order
        else df.limit(limit)
    )


def preview_co2(silver: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` CO2 readings, ordered by zone and hour."""
    return preview_rows(
        silver.select(*ZONE_HOUR_COLUMNS, "co2_ppm"), ZONE_HOUR_COLUMNS, limit
    )


def _with_row_number(small_df: DataFrame, order: Sequence[str]) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )
