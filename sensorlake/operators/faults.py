"""Detectors for device faults: frozen values, lost readings, buffer flushes, spikes and position jumps."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    lead,
    lit,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sensorlake.functions.grid import haversine_metres, has_valid_coordinates
from sensorlake.functions.labels import all_of, any_of, within
from sensorlake.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    seconds_between,
    utc_hour,
)
from sensorlake.operators.clocks import (
    select_median_rows,
    twice_median,
    with_corrected_time,
)
from sensorlake.operators.fleet import (
    ARRIVAL_ORDER,
    SENSOR_VALUE_COLUMNS,
    Fleet,
    has_all_values,
    has_valid_clock,
    rename_to_bronze_columns,
)
from sensorlake.operators.frames import union_all
from sensorlake.operators.gold import gold_measures
from sensorlake.operators.series import max_aggregate, min_aggregate
from sensorlake.operators.silver import clean_readings, with_zone
from sensorlake.rules import DEFAULT_RULES, Rules

# Sensors report every 7 to 13 seconds, so one missed reading leaves a gap of at least 14 seconds.
REPORTING_INTERVAL = 10 * SECOND
MAX_NORMAL_GAP = 13.5 * SECOND
MIN_FROZEN_RUN_LENGTH = 3
MAX_BURST_GAP = 2 * SECOND
MIN_BURST_SIZE = 3


def find_frozen_runs(
    fleet: Fleet, min_length: int = MIN_FROZEN_RUN_LENGTH
) -> DataFrame:
    """Find runs in which all four sensor values are unchanged. Incomplete readings neither extend nor end a run."""
    runs = fleet.by_event_time.runs(
        fleet.first_copies.filter(has_all_values()),
        carried=SENSOR_VALUE_COLUMNS,
        continues=lambda earlier, later: all_of(
            earlier[name] == later[name] for name in SENSOR_VALUE_COLUMNS
        ),
        min_size=min_length,
    )
    return runs.select(
        "sensor_id",
        col("first.event_time").alias("start_time"),
        col("last.event_time").alias("end_time"),
        col("size").alias("run_length"),
        "first.co2_ppm",
        "first.noise_dba",
    )


def drop_frozen_runs(
    fleet: Fleet, min_length: int = MIN_FROZEN_RUN_LENGTH
) -> DataFrame:
    """Return the deduplicated readings that are not part of a run found by :func:`find_frozen_runs`.

    A reading is frozen if and only if it is one of ``min_length`` consecutive equal readings, so no range join is
    needed.
    """
    reach = min_length - 1
    offsets = [offset for offset in range(-reach, reach + 1) if offset]

    def flag_frozen(window: WindowSpec) -> dict[str, Column]:
        matches = {
            offset: lead("sensed", offset).over(window).eqNullSafe(col("sensed"))
            for offset in offsets
        }
        spans = (range(start, start + min_length) for start in range(-reach, 1))
        return {
            "frozen": any_of(
                all_of(matches[offset] for offset in span if offset) for span in spans
            )
        }

    df = fleet.first_copies.withColumns(
        {"complete": has_all_values(), "sensed": struct(*SENSOR_VALUE_COLUMNS)}
    )
    non_frozen = fleet.by_event_time.within("complete").with_neighbours(
        df, reach, flag_frozen, keep=~(col("complete") & col("frozen"))
    )
    return non_frozen.select(*fleet.timed.columns)


def _count_missed_readings(gap_micros: Column, interval: timedelta) -> Column:
    """Estimate the number of readings missed in a gap, which is always at least one."""
    return greatest(
        floor((2 * gap_micros + to_micros(interval)) / (2 * to_micros(interval))) - 1,
        lit(1),
    )


def find_gaps(
    fleet: Fleet,
    interval: timedelta = REPORTING_INTERVAL,
    max_normal_gap: timedelta = MAX_NORMAL_GAP,
) -> DataFrame:
    """Find gaps in each sensor's time series and estimate the number of missed readings."""
    gap_micros = micros_between("gap_start", "event_time")
    gaps = fleet.ordered_by("event_time", "seq").with_neighbours(
        fleet.timed,
        reach=1,
        columns=lambda window: {"gap_start": F.lag("event_time").over(window)},
        keep=gap_micros > to_micros(max_normal_gap),
    )
    return gaps.select(
        "sensor_id",
        "gap_start",
        col("event_time").alias("gap_end"),
        seconds_between("gap_start", "event_time").alias("gap_seconds"),
        _count_missed_readings(gap_micros, interval).alias("missed"),
    )


def find_bursts(
    fleet: Fleet, max_gap: timedelta = MAX_BURST_GAP, min_size: int = MIN_BURST_SIZE
) -> DataFrame:
    """Find bursts of near-simultaneous arrivals per sensor, typical of a buffer flush. Duplicates are included."""
    bursts = fleet.by_arrival.runs(
        fleet.timed,
        carried=(),
        continues=lambda a, b: micros_between(a["arrival_time"], b["arrival_time"])
        <= to_micros(max_gap),
        measures={"oldest_event": min_aggregate(col("event_time"))},
        min_size=min_size,
    )
    return bursts.select(
        "sensor_id",
        col("first.arrival_time").alias("burst_start"),
        col("last.arrival_time").alias("burst_end"),
        col("size").alias("burst_size"),
        "oldest_event",
    )


def find_spikes(
    fleet: Fleet, reach: int = 5, threshold: float = 300, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find in-range CO2 values that differ from the rolling median by more than ``threshold``.

    The median covers the reading itself and ``reach`` readings on either side.
    """

    def collect_window_values(window: WindowSpec) -> dict[str, Column]:
        neighbours = (
            lead("co2_ppm", offset).over(window)
            for offset in range(-reach, reach + 1)
            if offset
        )
        return {"nearby": array("co2_ppm", *neighbours)}

    co2 = col("co2_ppm")
    window_values = col("nearby")
    # The median lies between the min and max, so only sort the array for readings that are far from one of them.
    candidates = fleet.by_event_time.with_neighbours(
        fleet.first_copies.filter(within("co2_ppm", rules.co2_range)),
        reach,
        collect_window_values,
        keep=greatest(co2 - array_min(window_values), array_max(window_values) - co2)
        > threshold,
    ).withColumn("nearby", sort_array(array_compact(window_values)))
    size = F.size(window_values)
    median = (
        get(window_values, shiftright(size - 1, 1))
        + get(window_values, shiftright(size, 1))
    ) / 2
    with_median = candidates.select(
        "sensor_id", "event_time", "co2_ppm", median.alias("local_median")
    )
    return with_median.filter(F.abs(co2 - col("local_median")) > threshold)


def find_position_jumps(
    fleet: Fleet, min_metres: float = 500, max_speed: float = 50
) -> DataFrame:
    """Find moves between a sensor's consecutive readings that exceed both ``min_metres`` and ``max_speed`` (m/s).

    Jumps are caused by a bad position fix or by devices sharing an id. Both put readings in the wrong zone.
    """

    def compute_displacement(window: WindowSpec) -> dict[str, Column]:
        origin = F.lag("latitude").over(window), F.lag("longitude").over(window)
        return {
            "left_at": F.lag("event_time").over(window),
            "metres": haversine_metres(*origin, col("latitude"), col("longitude")),
        }

    speed = try_divide("metres", seconds_between("left_at", "event_time"))
    jumps = fleet.by_event_time.with_neighbours(
        fleet.first_copies.filter(has_valid_coordinates()),
        1,
        compute_displacement,
        keep=(col("metres") > min_metres) & (speed > max_speed),
    )
    return jumps.select(
        "sensor_id",
        "left_at",
        "event_time",
        "latitude",
        "longitude",
        "metres",
        speed.alias("speed"),
    )


def build_fault_filtered_gold(fleet: Fleet, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build Gold from deduplicated, non-frozen readings corrected for clock skew, with a distinct sensor count."""
    valid_readings = with_zone(
        clean_readings(rename_to_bronze_columns(drop_frozen_runs(fleet)), rules), rules
    )
    return (
        with_corrected_time(valid_readings, fleet)
        .groupBy("zone", utc_hour("corrected_time").alias("hour"))
        .agg(*gold_measures(), count_distinct("sensor_id").alias("sensor_count"))
    )


def _completes_run(continuations: list[Column]) -> Column:
    """True for the row at which a run reaches ``len(continuations)`` rows.

    ``continuations[n]`` indicates whether the run extends to the row at lag ``n + 1``.
    """
    return all_of(continuations[:-1]) & ~continuations[-1]


def _detect_event_time_faults(fleet: Fleet) -> DataFrame:
    """Return the rows that contribute to the ``duplicates``, ``missed`` or ``stuck`` counts, using a single sort."""
    series = fleet.ordered_by("event_time", *ARRIVAL_ORDER)

    def is_complete_first_copy(prev_time: Column) -> Column:
        return has_all_values().eqNullSafe(True) & ~prev_time.eqNullSafe(
            col("event_time")
        )

    def build_fault_columns(window: WindowSpec) -> dict[str, Column]:
        prev_time = coalesce("time_before", F.lag("event_time").over(window))
        gap = micros_between(prev_time, "event_time")
        values = when(is_complete_first_copy(prev_time), struct(*SENSOR_VALUE_COLUMNS))
        offsets = range(1, MIN_FROZEN_RUN_LENGTH + 1)
        ignore_nulls = lit(True)
        lags = (
            call_function("lag", values, lit(offset), lit(None), ignore_nulls)
            for offset in offsets
        )
        matches = [(lag.over(window) == values).eqNullSafe(True) for lag in lags]
        return {
            "duplicates": when(gap == 0, 1),
            "missed": when(
                gap > to_micros(MAX_NORMAL_GAP),
                _count_missed_readings(gap, REPORTING_INTERVAL),
            ),
            "stuck": when(_completes_run(matches), MIN_FROZEN_RUN_LENGTH).when(
                all_of(matches), 1
            ),
        }

    # The first row of a slice may turn out to be a duplicate, so the reach is one more than the lags need.
    return series.with_neighbours(
        series.with_previous(fleet.timed, "time_before", "event_time"),
        MIN_FROZEN_RUN_LENGTH + 1,
        build_fault_columns,
        keep=coalesce("duplicates", "missed", "stuck").isNotNull(),
        among=is_complete_first_copy(col("time_before")),
    ).select("sensor_id", "duplicates", "missed", "stuck")


def _detect_arrival_faults(fleet: Fleet) -> DataFrame:
    """Return the rows that are ``late`` or bring a ``burst`` to its minimum size, using a single sort."""

    def flag_bursts(window: WindowSpec) -> dict[str, Column]:
        arrival_times = [
            F.lag("arrival_time", offset).over(window)
            for offset in range(MIN_BURST_SIZE + 1)
        ]
        gaps = (
            micros_between(earlier, later) for later, earlier in pairwise(arrival_times)
        )
        return {
            "burst": _completes_run(
                [(gap <= to_micros(MAX_BURST_GAP)).eqNullSafe(True) for gap in gaps]
            )
        }

    valid_event_time = when(has_valid_clock(), col("event_time"))
    arrivals = fleet.by_arrival.with_totals(
        fleet.timed, before={"newest_seen": max_aggregate(valid_event_time)}
    )
    arrivals = arrivals.withColumn("late", valid_event_time < col("newest_seen"))
    faults = fleet.by_arrival.with_neighbours(
        arrivals, MIN_BURST_SIZE, flag_bursts, keep=col("late") | col("burst")
    )
    return faults.select("sensor_id", "late", "burst")


def build_health_report(fleet: Fleet) -> DataFrame:
    """Build a maintenance report with one row per sensor and the totals of all detectors.

    The readings are sorted three times: by event time, by arrival and by clock offset. The few rows with findings are
    unioned and aggregated, so no join is needed.
    """
    findings = union_all(
        fleet.readings.filter(isnotnull("sensor_id")).select(
            "sensor_id", "arrival_time", "event_time"
        ),
        _detect_event_time_faults(fleet),
        _detect_arrival_faults(fleet),
        select_median_rows(fleet).select("sensor_id", "clock_offset"),
    )
    return findings.groupBy("sensor_id").agg(
        count("arrival_time").alias("message_count"),
        F.max("arrival_time").alias("last_seen"),
        (count("arrival_time") - count("event_time")).alias("untimed_count"),
        count("duplicates").alias("duplicate_count"),
        zeroifnull(F.sum("missed")).alias("missed_count"),
        zeroifnull(F.sum("stuck")).alias("stuck_count"),
        count_if("late").alias("late_count"),
        count_if("burst").alias("burst_count"),
        (twice_median() / (2 * to_micros(SECOND))).alias("skew_seconds"),
    )
