"""Compare sketch estimates with exact results, on captured tables and on data whose cardinality exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from sensorlake.operators import sketches
from sensorlake.operators.fleet import flatten_location
from sensorlake.operators.silver import with_zone
from sensorlake.plans import devices, trends
from sensorlake.plans.inputs import load_silver
from sensorlake.sources.captures import load
from tests.compare import records, collect_tuples
from tests.samples import NAN, make_fleet_df, sent


@pytest.fixture(scope="module")
def crowd(spark):
    """Return skewed synthetic readings: a third from one sensor ID, just over 1% from the empty ID, the rest from unique IDs."""
    row_id = col("id")
    sensor_id = (
        when(row_id % 3 == 0, "factory")
        .when(row_id % 99 == 1, "")
        .otherwise(row_id.cast("string"))
    )
    base_df = make_fleet_df(spark, sent(0)).withColumn(
        "id", explode(sequence(lit(0), lit(89_999)))
    )
    edge_cases_df = make_fleet_df(
        spark,
        sent(0, sensor_id=None),
        sent(None, 86400, location=None),
        sent(0, location={"lat": NAN}),
    )
    return (
        base_df.withColumn("sensor_id", sensor_id)
        .drop("id")
        .union(edge_cases_df)
        .repartition(6)
    )


def assert_percentiles(estimates_df, silver_df):
    values_by_group = defaultdict(list)
    for row, metric in product(records(silver_df), ("co2_ppm", "noise_db")):
        values_by_group[row["zone"], row["hour"], metric].append(row[metric])
    estimates = {row[:3]: row[3:] for row in collect_tuples(estimates_df)}
    assert estimates.keys() == values_by_group.keys()
    for key, (count, *quantiles) in estimates.items():
        values = sorted(values_by_group[key])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert (
                lower_rank < upper_rank
                and lower_rank / count <= probability + 0.01
                and upper_rank / count >= probability - 0.01
            )


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, data):
    assert_percentiles(
        trends.approx_zone_percentiles(spark, data), load_silver(spark, data)
    )
    skewed_df = spark.range(60_000).selectExpr(
        "'z' as zone",
        "if(id = 0, 1, null) as hour",
        "pow(id % 9973, 3) as co2_ppm",
        "double(id % 3 * id) as noise_db",
    )
    assert_percentiles(sketches.estimate_zone_percentiles(skewed_df), skewed_df)


def assert_active_sensors(estimates_df, readings_df):
    sensor_ids_by_group = defaultdict(list)
    for row in records(
        with_zone(flatten_location(readings_df)).filter("sensor_id is not null")
    ):
        for key in product((row["zone"], "all"), (row["arrival_time"].date(), None)):
            sensor_ids_by_group[key].append(row["sensor_id"])
    estimates = {row[:2]: row[2:] for row in collect_tuples(estimates_df)}
    assert estimates.keys() == sensor_ids_by_group.keys()
    for key, (message_count, estimate) in estimates.items():
        exact_count = len(set(sensor_ids_by_group[key]))
        assert (
            message_count == len(sensor_ids_by_group[key])
            and abs(estimate - exact_count) <= 0.05 * exact_count
        )


def test_distinct_sensor_estimates_are_within_five_percent_at_all_grouping_levels(
    spark, data, crowd
):
    assert_active_sensors(
        trends.approx_active_sensors(spark, data), load(spark, data, "fleet_readings")
    )
    assert_active_sensors(
        sketches.estimate_active_sensors(sketches.build_sensor_sketches(crowd)), crowd
    )


def assert_heavy_senders(estimates_df, readings_df):
    arrivals = collect_tuples(
        readings_df.filter("sensor_id is not null").select("arrival_time", "sensor_id")
    )
    exact_counts = Counter(
        (arrival_time.date(), sensor_id) for arrival_time, sensor_id in arrivals
    )
    daily_totals = Counter(arrival_time.date() for arrival_time, _ in arrivals)
    estimates = {row[:2]: row[2:] for row in collect_tuples(estimates_df)}
    assert estimates.keys() >= {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * daily_totals[key[0]]
    }
    for key, (estimate, total) in estimates.items():
        assert total == daily_totals[key[0]] and exact_counts[
            key
        ] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_finds_all_heavy_hitters_and_excludes_low_volume_sensors(spark, data, crowd):
    assert_heavy_senders(
        devices.chatty_sensors(spark, data), load(spark, data, "fleet_readings")
    )
    assert_heavy_senders(sketches.find_heavy_hitters(crowd), crowd)
