"""Assign zones with a spatial join, for zoning plans that are too large for a single conditional expression."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from sensorlake.cluster import can_broadcast, materialize
from sensorlake.operators.frames import with_interval_index
from sensorlake.operators.gold import summarise
from sensorlake.rules import UNKNOWN_ZONE

_GRID_LINES = 127


def with_planned_zone(
    readings: DataFrame, boxes: DataFrame, output_col: str
) -> DataFrame:
    """Add each reading's zone from the containing bounding box with the lowest ``priority`` value, or ``unknown``.

    The boxes are indexed on a grid whose lines are quantiles of the box edges, so it is finer where boxes are dense
    and its size does not depend on their extent. Each reading is compared only with the boxes in its grid cell, via
    an equi-join that keeps one row per reading. If the index is small enough to broadcast, readings are not shuffled.
    """
    boxes = boxes.filter(
        (col("lat_min") <= col("lat_max")) & (col("lon_min") <= col("lon_max"))
    )
    corners = boxes.select("lat_min", "lon_min").union(
        boxes.select("lat_max", "lon_max")
    )
    quantiles = [line / (_GRID_LINES - 1) for line in range(_GRID_LINES)]
    lat_lines, lon_lines = (
        sorted(set(lines))
        for lines in corners.approxQuantile(corners.columns, quantiles, 0.001)
    )

    cell_ranges = _with_grid_bands(boxes, lat_lines, y_from="lat_min", y_to="lat_max")
    cell_ranges = _with_grid_bands(
        cell_ranges, lon_lines, x_from="lon_min", x_to="lon_max"
    )
    box = struct("priority", "lat_min", "lat_max", "lon_min", "lon_max", "zone")
    index = materialize(
        cell_ranges.withColumn("_y", explode(sequence("y_from", "y_to")))
        .withColumn("_x", explode(sequence("x_from", "x_to")))
        .groupBy("_y", "_x")
        .agg(sort_array(collect_list(box)).alias("_boxes"))
    )
    if can_broadcast(
        index.sparkSession, index.agg(zeroifnull(F.sum(size("_boxes")))).first()[0]
    ):
        index = broadcast(index)

    containing_boxes = F.filter(
        "_boxes",
        lambda b: col("latitude").between(b.lat_min, b.lat_max)
        & col("longitude").between(b.lon_min, b.lon_max),
    )
    gridded = _with_grid_bands(
        _with_grid_bands(readings, lat_lines, _y="latitude"), lon_lines, _x="longitude"
    )
    zone = coalesce(get(containing_boxes, 0)["zone"], lit(UNKNOWN_ZONE))
    return gridded.join(index, ["_y", "_x"], "left").select(
        *readings.columns, zone.alias(output_col)
    )


def _with_grid_bands(
    df: DataFrame, lines: list[float], **coordinates: str
) -> DataFrame:
    """For each coordinate column, add the index of the grid interval that contains its value."""
    df = df.withColumn("_lines", from_json(lit(json.dumps(lines)), "array<double>"))
    for output_col, coordinate_col in coordinates.items():
        df = with_interval_index(df, output_col, coordinate_col, "_lines", len(lines))
    return df.drop("_lines")


def summarise_zone_changes(silver: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute the Gold metrics, grouped by each reading's current zone and its zone under a new plan."""
    return summarise(
        with_planned_zone(silver, boxes, "new_zone"),
        col("zone").alias("old_zone"),
        "new_zone",
    )
