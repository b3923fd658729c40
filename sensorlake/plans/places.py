"""Queries for maps and zoning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import maps, zoning
from sensorlake.operators.panels import select_map_readings
from sensorlake.operators.sampling import sample_per_group
from sensorlake.plans import sql
from sensorlake.plans.inputs import load_silver
from sensorlake.sources.captures import load

_STEPS = "unnest([-1, -1, -1, 0, 0, 0, 1, 1, 1]) AS dy, unnest([-1, 0, 1, -1, 0, 1, -1, 0, 1]) AS dx"
_HIGH_COUNT = "count(*) FILTER (pollution_category = 'High Impact')"


def _cell_sql(cells_per_degree: int | str) -> str:
    axes = {"cell_y": "latitude", "cell_x": "longitude"}
    return ", ".join(
        f"floor({coord_col} * {cells_per_degree})::BIGINT AS {axis}"
        for axis, coord_col in axes.items()
    )


def map_heat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into heatmap cells at three zoom levels, so maps do not have to load every reading."""
    return maps.build_heatmap_cells(load_silver(spark, data_dir))


MAP_HEAT_CELLS_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT cells_per_degree, {_cell_sql("cells_per_degree")}, {sql.MEASURES}, {_HIGH_COUNT} AS high_impact_count
FROM (SELECT *, unnest([100, 1000, 10000]) AS cells_per_degree FROM silver WHERE {sql.HAS_VALID_COORDINATES}) GROUP BY ALL
"""


def map_sample(
    spark: SparkSession, data_dir: str, *, size: int = 500, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of map points for plotting, stratified by zone so small zones stay represented."""
    sample_df = sample_per_group(
        select_map_readings(load_silver(spark, data_dir)), "zone", size, seed
    )
    return sample_df.withColumnRenamed("group_count", "zone_count")


def rezone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how all readings are reassigned from the built-in zones to a large, overlapping zoning plan."""
    return zoning.summarise_zone_changes(
        load_silver(spark, data_dir), load(spark, data_dir, "zone_boxes")
    )


REZONE_HISTORY_SQL = f"""
WITH {sql.LAYER_CTES}
SELECT zone AS old_zone, new_zone, {sql.MEASURES} FROM (
    SELECT *, (
        SELECT coalesce(arg_min(box.zone, priority), 'unknown') FROM zone_boxes box
        WHERE latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max) AS new_zone
    FROM silver)
GROUP BY ALL
"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high-impact grid cells into connected components, ignoring zone boundaries."""
    return maps.find_hotspots(load_silver(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE {sql.LAYER_CTES},
hot AS (
    SELECT {_cell_sql(10000)}, count(*) AS record_count, {_HIGH_COUNT} AS high_count
    FROM silver WHERE {sql.HAS_VALID_COORDINATES} GROUP BY ALL HAVING 4 * high_count >= record_count),
links AS MATERIALIZED (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS neighbour
    FROM (SELECT *, {_STEPS} FROM hot) a JOIN hot b ON b.cell_y = a.cell_y + dy AND b.cell_x = a.cell_x + dx),
reached(cell, seed) AS (
    SELECT cell, cell FROM links GROUP BY cell HAVING min(neighbour) = cell
    UNION SELECT neighbour, seed FROM reached JOIN links USING (cell))
SELECT hot.*, region[1] AS region_y, region[2] AS region_x, count(*) OVER (PARTITION BY region) AS region_cells
FROM hot JOIN (SELECT cell, min(seed) AS region FROM reached GROUP BY cell) ON cell = [cell_y, cell_x]
"""


def discover_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose zone bounding boxes around the density peaks of readings outside all existing zones."""
    return maps.find_density_peaks(load_silver(spark, data_dir))


DISCOVER_ZONES_SQL = f"""
WITH RECURSIVE {sql.LAYER_CTES},
outside AS (SELECT *, {_cell_sql(2000)} FROM silver WHERE zone = 'unknown' AND {sql.HAS_VALID_COORDINATES}),
cells AS (SELECT cell_y, cell_x, count(*) AS n FROM outside GROUP BY ALL),
pointers AS MATERIALIZED (
    SELECT [a.cell_y, a.cell_x] AS cell, first([b.cell_y, b.cell_x] ORDER BY b.n DESC, b.cell_y, b.cell_x) AS target
    FROM (SELECT *, {_STEPS} FROM cells) a JOIN cells b ON b.cell_y = a.cell_y + dy AND b.cell_x = a.cell_x + dx
    GROUP BY ALL),
basins(cell, peak) AS (
    SELECT cell, cell FROM pointers WHERE cell = target
    UNION SELECT pointers.cell, peak FROM basins JOIN pointers ON target = basins.cell)
SELECT peak[1] AS peak_y, peak[2] AS peak_x, count(DISTINCT cell) AS cell_count, count(*) AS record_count,
    min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM outside JOIN basins ON cell = [cell_y, cell_x] GROUP BY peak HAVING record_count >= 10
"""


def fill_co2_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate CO2 levels for empty grid cells up to five cells away from a measured cell."""
    return maps.interpolate_co2_surface(load_silver(spark, data_dir))


def _fill_step_sql(number: int) -> str:
    return f"""
surface_{number} AS MATERIALIZED (
    SELECT * FROM surface_{number - 1} UNION ALL
    SELECT * FROM (
        SELECT cell_y + dy AS cell_y, cell_x + dx AS cell_x, {number}, avg(co2_ppm)
        FROM (SELECT *, {_STEPS} FROM surface_{number - 1}) GROUP BY 1, 2)
    ANTI JOIN surface_{number - 1} USING (cell_y, cell_x))"""


FILL_CO2_SURFACE_SQL = f"""
WITH {sql.LAYER_CTES},
surface_0 AS (
    SELECT {_cell_sql(1000)}, 0 AS fill_round, avg(co2_ppm) AS co2_ppm FROM silver WHERE {sql.HAS_VALID_COORDINATES} GROUP BY ALL),
{",".join(map(_fill_step_sql, range(1, 6)))}
SELECT * FROM surface_5
"""
