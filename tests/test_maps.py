"""Tests for region detection, zoning and sampling against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import product
from statistics import fmean, pstdev

from pyspark.sql.functions import desc

from sensorlake import schemas
from sensorlake.operators import maps
from sensorlake.operators.panels import select_map_readings
from sensorlake.operators.sampling import sample_per_group
from sensorlake.operators.silver import build_silver
from sensorlake.operators.zoning import with_planned_zone
from sensorlake.plans import places
from sensorlake.plans.inputs import load_silver
from tests.compare import assert_same_rows, records, collect_tuples
from tests.samples import INF, NAN, bronze, make_df


def create_grid_readings(spark, cells, cells_per_degree, **fields):
    centres = (
        {
            "latitude": (y + 0.5) / cells_per_degree,
            "longitude": (x + 0.5) / cells_per_degree,
        }
        for y, x in cells
    )
    return build_silver(bronze(spark, *(centre | fields for centre in centres)))


def find_connected_regions(cells):
    regions = {}
    for seed in sorted(cells):
        frontier = [seed]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in regions:
                regions[cell] = seed
                frontier += product((y - 1, y, y + 1), (x - 1, x, x + 1))
    return regions


def test_connected_regions_span_tiles_and_hemispheres(spark, at_any_size):
    rng = random.Random(5)
    random_cells = {
        cell for cell in product(range(240, 270), repeat=2) if rng.random() < 0.35
    }
    u_shaped_region = {(y, x) for y in (-1, 1) for x in range(-1200, 1200)} | {
        (0, 1200)
    }
    regions = find_connected_regions(random_cells | u_shaped_region)
    region_sizes = Counter(regions.values())
    hotspots_df = maps.find_hotspots(
        create_grid_readings(spark, regions, 10000, co2_ppm=900.0)
    )
    assert_same_rows(
        hotspots_df,
        [
            (*cell, 1, 1, *region, region_sizes[region])
            for cell, region in regions.items()
        ],
    )


def test_hotspot_requires_at_least_25_percent_high_impact_readings(spark):
    high_impact_df = create_grid_readings(spark, [(0, 0), (0, 1)], 10000, co2_ppm=900.0)
    normal_df = create_grid_readings(spark, [(0, 0)] * 3 + [(0, 1)] * 4, 10000)
    assert_same_rows(
        maps.find_hotspots(high_impact_df.union(normal_df)), [(0, 0, 4, 1, 0, 0, 1)]
    )


def test_density_peaks_break_ties_by_lowest_cell_index_and_split_at_local_minima(
    spark, at_any_size
):
    uniform_cells = [(7, x) for x in range(-300, 300)]
    multimodal_cells = [
        (50, x)
        for x, density in enumerate([9, 2, 1, 3, 9, 0, 9])
        for _ in range(density)
    ]
    peaks_df = maps.find_density_peaks(
        create_grid_readings(spark, uniform_cells + multimodal_cells, 2000)
    )
    assert_same_rows(
        [row[:4] for row in collect_tuples(peaks_df)],
        [(7, -300, 600, 600), (50, 0, 2, 11), (50, 4, 3, 13)],
    )


def test_interpolation_fills_empty_cells_with_mean_of_previously_filled_neighbours(
    spark,
):
    west_df = create_grid_readings(spark, [(0, -2)], 1000, co2_ppm=400.0)
    east_df = create_grid_readings(spark, [(0, 2)], 1000, co2_ppm=800.0)
    surface = {
        row[:2]: row[2:]
        for row in collect_tuples(
            maps.interpolate_co2_surface(west_df.union(east_df), steps=2)
        )
    }
    assert set(surface) == set(product(range(-2, 3), range(-4, 5)))
    assert [surface[0, x] for x in range(-2, 3)] == [
        (0, 400.0),
        (1, 400.0),
        (2, 600.0),
        (1, 800.0),
        (0, 800.0),
    ]


def test_zoning_picks_lowest_priority_value_with_overlapping_degenerate_and_inverted_boxes(
    spark, at_any_size
):
    rng = random.Random(6)
    bounds = [-INF, *map(float, range(-5, 6)), INF]
    zone_boxes = [
        (priority, f"zone {priority % 7}", *rng.choices(bounds, k=4))
        for priority in rng.sample(range(99), 40)
    ]
    points = list(product([step / 2 for step in range(-12, 13)] + [INF], repeat=2))
    columns = ("priority", "zone", "lat_min", "lat_max", "lon_min", "lon_max")
    boxes_df = make_df(
        spark, schemas.ZONE_BOXES, (dict(zip(columns, box)) for box in zone_boxes)
    )
    readings_df = bronze(
        spark, *({"latitude": lat, "longitude": lon} for lat, lon in points)
    )

    def get_expected_zone(lat, lon):
        matching_zones = (
            box[1]
            for box in sorted(zone_boxes)
            if box[2] <= lat <= box[3] and box[4] <= lon <= box[5]
        )
        return next(matching_zones, "unknown")

    zoned_df = with_planned_zone(
        readings_df.select("latitude", "longitude"), boxes_df, "zone"
    )
    assert_same_rows(
        zoned_df, [(*point, get_expected_zone(*point)) for point in points]
    )


def test_sampling_treats_duplicates_as_separate_rows_and_keeps_small_groups_in_full(
    spark, at_any_size
):
    large_group = [("large", 0.0)] * 3000 + [
        ("large", float(i)) for i in range(1, 6001)
    ]
    small_group = [("small", None), ("small", NAN), ("small", NAN)]
    df = make_df(
        spark,
        "zone string, value double",
        ({"zone": zone, "value": value} for zone, value in large_group + small_group),
    )
    sample = collect_tuples(sample_per_group(df, "zone", 300))
    assert_same_rows(
        [(row[0], row[3]) for row in sample if row[0] == "small"], small_group
    )
    assert sorted(row[1:3] for row in sample if row[0] == "large") == [
        (rank, 9000) for rank in range(1, 301)
    ]
    value_counts = Counter(row[3] for row in sample if row[0] == "large")
    assert 70 < value_counts.pop(0.0) < 130 and set(value_counts.values()) == {1}
    assert_same_rows(
        sample_per_group(df.orderBy(desc("value")).repartition(7), "zone", 300), sample
    )


def test_map_sample_is_representative_of_each_zone(spark, data):
    points_df = select_map_readings(load_silver(spark, data))
    sample_df = places.map_sample(spark, data)
    assert not Counter(collect_tuples(sample_df.select(points_df.columns))) - Counter(
        collect_tuples(points_df)
    )
    population_and_sample = records(points_df), records(sample_df)
    for (zone,) in collect_tuples(points_df.select("zone").distinct()):
        population_noise, sample_noise = (
            [row["noise_db"] for row in rows if row["zone"] == zone]
            for rows in population_and_sample
        )
        assert len(sample_noise) == min(500, len(population_noise))
        assert (
            abs(fmean(sample_noise) - fmean(population_noise))
            < pstdev(population_noise) / 4
        )
