"""Approximate aggregates using fixed-size, mergeable sketches. Each takes one pass and shuffles only the sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from sensorlake.functions.times import utc_date
from sensorlake.operators.fleet import flatten_location
from sensorlake.operators.silver import with_zone
from sensorlake.operators.trends import SUBTOTAL_LABEL
from sensorlake.rules import DEFAULT_RULES, Rules

SENSOR_SKETCHES_SCHEMA = (
    "zone string, arrival_date date, message_count bigint, sensors binary"
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_zone_percentiles(
    silver: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p50, p95 and p99 of CO2 and noise per zone and hour. Each estimate is an observed value."""
    metrics = ["co2_ppm", "noise_db"]
    accuracy = math.ceil(1 / rank_error)
    estimates = (
        percentile_approx(name, [0.5, 0.95, 0.99], accuracy).alias(name)
        for name in metrics
    )
    return (
        silver.groupBy("zone", "hour")
        .agg(count("*").alias("record_count"), *estimates)
        .unpivot(["zone", "hour", "record_count"], metrics, "metric", "estimates")
        .select(
            "zone",
            "hour",
            "metric",
            "record_count",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
        )
    )


def build_sensor_sketches(
    fleet_readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count messages and build a storable HyperLogLog sketch of sensor ids per zone and arrival date."""
    zoned = with_zone(
        flatten_location(fleet_readings.filter(isnotnull("sensor_id"))), rules
    )
    # Hash the ids first: the sketch ignores the empty string, which is a valid sensor id.
    sensor_sketch = hll_sketch_agg(xxhash64("sensor_id"), _REGISTER_BITS)
    return zoned.groupBy("zone", utc_date("arrival_time").alias("arrival_date")).agg(
        count("*").alias("message_count"), sensor_sketch.alias("sensors")
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct sensors per zone and date, per zone, per date (zone ``all``) and overall."""
    return (
        sketches.cube("zone", "arrival_date")
        .agg(
            F.sum("message_count").alias("message_count"),
            hll_sketch_estimate(hll_union_agg("sensors")).alias("active_sensors"),
        )
        .fillna(SUBTOTAL_LABEL, ["zone"])
    )


def find_heavy_hitters(fleet_readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all sensor ids with more than ``share`` of an arrival date's messages, and none with under half of that.

    A frequent-items sketch with 20 / ``share`` counters has an error below ``share`` / 5.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(20 / share)
    frequent_items = call_function(
        "approx_top_k", col("sensor_id"), lit(top_k), lit(num_counters)
    )
    return (
        fleet_readings.filter(isnotnull("sensor_id"))
        .groupBy(utc_date("arrival_time").alias("arrival_date"))
        .agg(frequent_items.alias("frequent"), count("*").alias("day_total"))
        .select(
            "arrival_date",
            inline("frequent").alias("sensor_id", "estimated_count"),
            "day_total",
        )
        .filter(col("estimated_count") > 0.75 * share * col("day_total"))
    )
