"""Per-sensor time series operators in event time. All of them ignore redelivered messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from sensorlake.functions.labels import is_number, pollution_category, within
from sensorlake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_number,
    period_start,
)
from sensorlake.operators.fleet import ARRIVAL_ORDER, Fleet
from sensorlake.operators.series import (
    MergeableAggregate,
    OrderedSeries,
    max_aggregate,
    sum_aggregate,
)
from sensorlake.operators.silver import with_zone
from sensorlake.rules import DEFAULT_RULES, HIGH_IMPACT, Rules


def _elapsed_micros(earlier: Column, later: Column) -> Column:
    return micros_between(earlier["event_time"], later["event_time"])


def _in_range(rules: Rules) -> Column:
    return within("co2_ppm", rules.co2_range) & within("noise_dba", rules.noise_range)


def find_discharge_cycles(fleet: Fleet, recharge_threshold: int = 10) -> DataFrame:
    """Find battery discharge cycles and their drain rates. A rise of over ``recharge_threshold`` starts a new cycle."""
    cycles = fleet.by_event_time.runs(
        fleet.first_copies.filter(col("battery").between(0, 100)),
        carried=["battery"],
        continues=lambda prev, curr: curr["battery"] - prev["battery"]
        <= recharge_threshold,
    )
    first, last = col("first"), col("last")
    return cycles.select(
        "sensor_id",
        first["event_time"].alias("start_time"),
        last["event_time"].alias("end_time"),
        first["battery"].alias("start_level"),
        last["battery"].alias("end_level"),
        col("size").alias("reading_count"),
        try_divide(
            first["battery"] - last["battery"],
            _elapsed_micros(first, last) / to_micros(HOUR),
        ).alias("drain_per_hour"),
    )


def find_firmware_periods(fleet: Fleet) -> DataFrame:
    """Build each sensor's firmware history (SCD Type 2). A rollback starts a new period; the last is open-ended."""
    periods = fleet.by_event_time.runs(
        fleet.first_copies.filter(isnotnull("fw")),
        carried=["fw"],
        continues=lambda prev, curr: prev["fw"] == curr["fw"],
    )
    return periods.select(
        "sensor_id",
        col("first.event_time").alias("valid_from"),
        col("after.event_time").alias("valid_to"),
        "first.fw",
        col("size").alias("reading_count"),
    )


def find_high_impact_episodes(
    fleet: Fleet,
    min_duration: timedelta = MINUTE,
    max_gap: timedelta = MINUTE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find periods of at least ``min_duration`` in which a sensor's readings were all high impact."""
    is_high = pollution_category(col("co2_ppm"), col("noise_dba"), rules) == HIGH_IMPACT
    episodes = fleet.by_event_time.runs(
        fleet.first_copies.filter(_in_range(rules)).withColumn("is_high", is_high),
        carried=["is_high"],
        continues=lambda prev, curr: prev["is_high"]
        & curr["is_high"]
        & (_elapsed_micros(prev, curr) <= to_micros(max_gap)),
        measures={
            "peak_co2": max_aggregate(col("co2_ppm")),
            "peak_noise": max_aggregate(col("noise_dba")),
        },
        min_size=2 if min_duration else 1,
    )
    first, last = col("first"), col("last")
    return episodes.filter(
        first["is_high"] & (_elapsed_micros(first, last) >= to_micros(min_duration))
    ).select(
        "sensor_id",
        first["event_time"].alias("start_time"),
        last["event_time"].alias("end_time"),
        col("size").alias("reading_count"),
        "peak_co2",
        "peak_noise",
    )


def find_zone_visits(
    fleet: Fleet, max_gap: timedelta = 5 * MINUTE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionise each sensor's readings into zone visits, with mean CO2 and the zone of the previous visit."""
    zoned = with_zone(
        fleet.first_copies.filter(is_number("latitude") & is_number("longitude")), rules
    )
    co2_valid = within("co2_ppm", rules.co2_range)
    visits = fleet.by_event_time.runs(
        zoned,
        carried=["zone"],
        continues=lambda prev, curr: (prev["zone"] == curr["zone"])
        & (_elapsed_micros(prev, curr) <= to_micros(max_gap)),
        measures={
            "co2_sum": sum_aggregate(when(co2_valid, col("co2_ppm"))),
            "co2_count": sum_aggregate(when(co2_valid, 1)),
        },
    )
    return visits.select(
        "sensor_id",
        col("first.event_time").alias("entered_at"),
        col("last.event_time").alias("left_at"),
        "first.zone",
        col("before.zone").alias("previous_zone"),
        col("size").alias("reading_count"),
        (col("co2_sum") / col("co2_count")).alias("avg_co2"),
    )


def compute_rolling_exposure(
    fleet: Fleet, lookback: timedelta = 15 * MINUTE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each reading, compute the sensor's reading count, mean CO2 and peak noise over the trailing ``lookback``.

    A sliding frame rescans its whole window for every row, which is quadratic for a high-frequency sensor. Instead,
    time is bucketed into blocks of length ``lookback`` and each reading gets a copy shifted forward by ``lookback``.
    A reading's window then consists of the original readings up to it in its block plus the shifted copies after it
    in that block, which takes only two running aggregates.
    """

    def with_shifted_copies(readings: DataFrame) -> DataFrame:
        shift = when(col("is_own"), 0).otherwise(to_micros(lookback))
        return (
            readings.select(
                "sensor_id", "event_time", *ARRIVAL_ORDER, "co2_ppm", "noise_dba"
            )
            .withColumn("is_own", explode(lit([False, True])))
            .withColumn("heard_at", timestamp_micros(unix_micros("event_time") + shift))
            .withColumn("block", period_number("heard_at", lookback))
        )

    def build_aggs(prefix: str, condition: Column) -> dict[str, MergeableAggregate]:
        return {
            f"{prefix}_count": sum_aggregate(when(condition, 1)),
            f"{prefix}_co2": sum_aggregate(when(condition, col("co2_ppm"))),
            f"{prefix}_noise": max_aggregate(when(condition, col("noise_dba"))),
        }

    expanded = with_shifted_copies(fleet.timed)
    blocks = OrderedSeries.of(
        expanded, keys=["sensor_id", "block"], order=["heard_at", "is_own"]
    )
    deduped = blocks.first_at_each_place(expanded, *ARRIVAL_ORDER).filter(
        _in_range(rules)
    )
    totals = blocks.with_totals(
        deduped,
        before=build_aggs("own", col("is_own")),
        after=build_aggs("echo", ~col("is_own")),
    )
    count = zeroifnull("own_count") + zeroifnull("echo_count") + 1
    return totals.filter("is_own").select(
        "sensor_id",
        col("heard_at").alias("event_time"),
        count.alias("window_count"),
        (
            (zeroifnull("own_co2") + zeroifnull("echo_co2") + col("co2_ppm")) / count
        ).alias("avg_co2"),
        greatest("own_noise", "echo_noise", "noise_dba").alias("max_noise"),
    )


def resample_co2(
    fleet: Fleet,
    step: timedelta = MINUTE,
    max_gap: timedelta = 5 * MINUTE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resample each sensor's CO2 to a regular grid, interpolating between readings at most ``max_gap`` apart."""
    gap = micros_between("time_before", "event_time")
    # Each reading emits the grid points since the previous reading. After a gap longer than max_gap, it emits a
    # point only if it falls exactly on the grid.
    just_before = timestamp_micros(unix_micros("event_time") - 1)
    lower_bound = when(gap <= to_micros(max_gap), col("time_before")).otherwise(
        just_before
    )
    first_point = period_number(lower_bound, step) + 1
    last_point = period_number("event_time", step)
    pairs = fleet.by_event_time.with_neighbours(
        fleet.first_copies.filter(within("co2_ppm", rules.co2_range)),
        reach=1,
        columns=lambda w: {
            "time_before": lag("event_time").over(w),
            "co2_before": lag("co2_ppm").over(w),
        },
        keep=first_point <= last_point,
    )
    on_grid = col("grid_time") == col("event_time")
    fraction = micros_between("time_before", "grid_time") / gap
    interpolated = col("co2_before") + (col("co2_ppm") - col("co2_before")) * fraction
    return (
        pairs.withColumn("point", explode(sequence(first_point, last_point)))
        .withColumn("grid_time", period_start(col("point"), step))
        .select(
            "sensor_id",
            "grid_time",
            when(on_grid, col("co2_ppm")).otherwise(interpolated).alias("co2_ppm"),
            when(on_grid, 0.0).otherwise(gap / to_micros(SECOND)).alias("span_seconds"),
        )
    )
