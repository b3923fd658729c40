"""Estimate each sensor's CO2 offset relative to other sensors in the same grid cell and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from sensorlake.cluster import prepare_lookup, materialize
from sensorlake.functions.grid import cell_axes, has_valid_coordinates, pack_cell
from sensorlake.functions.labels import within
from sensorlake.functions.times import HOUR, period_number
from sensorlake.operators.fleet import has_sensor_and_event_time, flatten_location
from sensorlake.rules import DEFAULT_RULES, Rules

_SLOT_KEYS = ["cell", "dated_hour"]


def estimate_sensor_offsets(
    fleet_readings: DataFrame,
    iterations: int = 10,
    cells_per_degree: int = 1000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``slot_count`` and ``offset_ppm`` for each sensor sharing a slot (grid cell, date and hour) with another.

    Slot baselines and sensor offsets are estimated alternately. Each sensor's residual sum is divided by its slot
    count plus one, which shrinks offsets with few comparisons towards zero. Comparing against slot baselines avoids
    a pairwise join, and the iterations use one mean per sensor and slot instead of raw readings.
    """
    valid_readings = flatten_location(
        fleet_readings.filter(has_sensor_and_event_time())
    ).filter(within("co2_ppm", rules.co2_range) & has_valid_coordinates())
    slot_cols = pack_cell(*cell_axes(cells_per_degree)).alias("cell"), period_number(
        "event_time", HOUR
    ).alias("dated_hour")
    all_means = materialize(
        valid_readings.groupBy("sensor_id", *slot_cols).agg(
            avg("co2_ppm").alias("mean_ppm")
        )
    )
    shared_slots = (
        all_means.groupBy(*_SLOT_KEYS).count().filter("count >= 2").drop("count")
    )
    means = materialize(
        all_means.join(prepare_lookup(shared_slots), _SLOT_KEYS, "left_semi")
    )
    sensor_count, slot_count = means.agg(
        count_distinct("sensor_id"), count_distinct(*_SLOT_KEYS)
    ).first()

    baseline_agg = avg(col("mean_ppm") - col("offset_ppm")).alias("level")
    offset_agg = (F.sum(col("mean_ppm") - col("level")) / (count("*") + 1)).alias(
        "offset_ppm"
    )
    count_agg = count("*").alias("slot_count")

    def update_offsets(means_with_offset: DataFrame) -> DataFrame:
        baselines = means_with_offset.groupBy(*_SLOT_KEYS).agg(baseline_agg)
        return (
            means.join(prepare_lookup(baselines, at_most=slot_count), _SLOT_KEYS)
            .groupBy("sensor_id")
            .agg(count_agg, offset_agg)
        )

    offsets = update_offsets(means.withColumn("offset_ppm", lit(0.0)))
    for _ in range(iterations - 1):
        # Materialising each estimate truncates the lineage, so losing an executor costs at most one iteration.
        offsets = update_offsets(
            means.join(
                prepare_lookup(offsets, at_most=sensor_count, store=True), "sensor_id"
            )
        )
    return offsets
