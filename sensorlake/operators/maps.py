"""Map layers. Readings are aggregated by grid cell first, so a high-volume station is one row in all later steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from sensorlake.cluster import prepare_lookup, materialize
from sensorlake.functions.grid import (
    NEIGHBOUR_OFFSETS,
    cell_axes,
    has_valid_coordinates,
    pack_cell,
    unpack_cell,
)
from sensorlake.operators.components import label_components
from sensorlake.operators.gold import gold_measures
from sensorlake.operators.silver import is_high_impact
from sensorlake.rules import UNKNOWN_ZONE


def _aggregate_by_cell(
    silver: DataFrame, cells_per_degree: int, *measures: Column
) -> DataFrame:
    return (
        silver.filter(has_valid_coordinates())
        .groupBy(pack_cell(*cell_axes(cells_per_degree)).alias("cell"))
        .agg(*measures)
    )


def _with_target_cell(cells: DataFrame, offsets: Column) -> DataFrame:
    """Explode each cell into one row per offset and add the ``target`` cell at that offset."""
    return cells.withColumn("step", explode(offsets)).withColumn(
        "target", col("cell") + col("step")
    )


def build_heatmap_cells(
    silver: DataFrame, zoom_levels: Sequence[int] = (100, 1000, 10000)
) -> DataFrame:
    """Compute the Gold measures and high-impact count per non-empty cell at each zoom level (cells per degree)."""
    return (
        silver.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *cell_axes(col("cells_per_degree")))
        .agg(*gold_measures(), count_if(is_high_impact()).alias("high_impact_count"))
    )


def find_hotspots(
    silver: DataFrame, cells_per_degree: int = 10000, min_high_share: float = 0.25
) -> DataFrame:
    """Find cells with a large share of high-impact readings and group them into connected regions.

    Cells are connected if they share an edge or a corner. Each region is labelled with its smallest cell id.
    """
    counts = count("*").alias("record_count"), count_if(is_high_impact()).alias(
        "high_count"
    )
    cells = _aggregate_by_cell(silver, cells_per_degree, *counts)
    hotspot_cells = materialize(
        cells.filter(col("high_count") >= min_high_share * col("record_count"))
    )
    edges = (
        _with_target_cell(
            hotspot_cells, lit([offset for offset in NEIGHBOUR_OFFSETS if offset >= 0])
        )
        .join(hotspot_cells.select(col("cell").alias("target")), "target", "left_semi")
        .select(col("cell").alias("a"), col("target").alias("b"))
    )
    regions = label_components(edges)
    region_sizes = regions.groupBy("component").agg(count("*").alias("region_cells"))
    labelled = hotspot_cells.join(regions, "cell").join(
        prepare_lookup(region_sizes), "component"
    )
    region_cols = unpack_cell(col("component"), "region")
    return labelled.select(
        *unpack_cell(col("cell")),
        "record_count",
        "high_count",
        *region_cols,
        "region_cells",
    )


def find_density_peaks(
    silver: DataFrame, cells_per_degree: int = 2000, min_readings: int = 10
) -> DataFrame:
    """Cluster the readings outside all zones and return the bounding boxes as candidates for new zones.

    Each cell points to the densest cell in its neighbourhood and is assigned to the peak where those pointers end.
    """
    bounds = {
        "lat_min": (F.min, "latitude"),
        "lat_max": (F.max, "latitude"),
        "lon_min": (F.min, "longitude"),
        "lon_max": (F.max, "longitude"),
    }
    cells = materialize(
        _aggregate_by_cell(
            silver.filter(col("zone") == UNKNOWN_ZONE),
            cells_per_degree,
            count("*").alias("record_count"),
            *(agg_func(axis).alias(name) for name, (agg_func, axis) in bounds.items()),
        )
    )
    is_same_cell = col("step") == 0
    pointers = materialize(
        _with_target_cell(cells, lit(list(NEIGHBOUR_OFFSETS)))
        .groupBy(col("target").alias("a"))
        .agg(
            max_by("cell", struct("record_count", -col("cell"))).alias("b"),
            *(
                F.max(when(is_same_cell, col(name))).alias(name)
                for name in ("record_count", *bounds)
            ),
        )
        .filter(isnotnull("record_count"))
    )
    return (
        pointers.join(
            label_components(pointers.select("a", "b")).withColumnRenamed("cell", "a"),
            "a",
        )
        .groupBy("component")
        .agg(
            F.max(when(col("a") == col("b"), col("a"))).alias("peak"),
            count("*").alias("cell_count"),
            F.sum("record_count").alias("record_count"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in bounds.items()),
        )
        .filter(col("record_count") >= min_readings)
        .select(
            *unpack_cell(col("peak"), "peak"), "cell_count", "record_count", *bounds
        )
    )


def interpolate_co2_surface(
    silver: DataFrame, cells_per_degree: int = 1000, steps: int = 5
) -> DataFrame:
    """Compute mean CO2 per cell and fill empty cells up to ``steps`` away with the mean of their filled neighbours.

    Only the most recently filled cells can border an empty one, so only they propagate their values. Each iteration
    is a single aggregation of the previous one, with no join, which keeps the query plan linear.
    """
    surface = _aggregate_by_cell(
        silver, cells_per_degree, avg("co2_ppm").alias("co2_ppm")
    ).withColumn("fill_round", lit(0))
    is_same_cell = col("step") == 0
    offsets = lit(list(NEIGHBOUR_OFFSETS))
    for fill_round in range(1, steps + 1):
        propagated = _with_target_cell(
            surface,
            when(col("fill_round") == fill_round - 1, offsets).otherwise(lit([0])),
        )
        surface = propagated.groupBy(col("target").alias("cell")).agg(
            coalesce(F.max(when(is_same_cell, col("co2_ppm"))), avg("co2_ppm")).alias(
                "co2_ppm"
            ),
            F.min(when(is_same_cell, col("fill_round")).otherwise(fill_round)).alias(
                "fill_round"
            ),
        )
    return surface.select(*unpack_cell(col("cell")), "fill_round", "co2_ppm")
