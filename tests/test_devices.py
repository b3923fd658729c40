"""Tests for fault detectors and per-sensor timelines, using inputs with hand-computable results."""

import math
import random

import pytest

from sensorlake.operators import clocks, faults, timelines
from sensorlake.operators.fleet import Fleet, deduplicate
from tests.compare import assert_same_rows
from tests.samples import INDUSTRIAL_LOCATION, NAN, naive_time_at, make_fleet_df, sent

pytestmark = pytest.mark.usefixtures("at_any_size")

MICROSECOND = 1e-6
IGNORED_READINGS = (sent(5, sensor_id=None, co2_ppm=9000), sent(None, 5, co2_ppm=9000))


def make_fleet(spark, *readings):
    return Fleet(make_fleet_df(spark, *readings, *IGNORED_READINGS))


def test_deduplicate_keeps_first_arrival_unchanged(spark):
    duplicates = sent(0, 9), sent(0, 3, co2_ppm=None), sent(0, 3)
    unique_readings = sent(MICROSECOND), sent(0, sensor_id="A"), sent(0, sensor_id="")
    assert_same_rows(
        deduplicate(
            make_fleet_df(spark, *duplicates, *unique_readings, *IGNORED_READINGS)
        ).select("sensor_id", "seq", "co2_ppm", "copies"),
        [("a", 1, None, 3), ("a", 3, 500, 1), ("A", 4, 500, 1), ("", 5, 500, 1)],
    )


def test_deduplicate_uses_arrival_order_regardless_of_values(spark):
    edge_case_values = {
        "temperature": NAN,
        "co2_ppm": 9000,
        "location": None,
        "fw": None,
    }
    duplicates = (
        sent(0, 2, temperature=None),
        sent(0, 1, seq=7, **edge_case_values),
        sent(0, 1, seq=7, **edge_case_values),
        sent(0, 1, seq=8),
    )
    null_arrival_pair = sent(9, seq=10), sent(9, seq=11, arrival_time=None)
    assert_same_rows(
        deduplicate(
            make_fleet_df(spark, *duplicates, *null_arrival_pair, *IGNORED_READINGS)
        ),
        [
            (
                "a",
                naive_time_at(0),
                7,
                naive_time_at(1),
                NAN,
                50.0,
                9000,
                55.0,
                None,
                None,
                80,
                None,
                4,
            ),
            (
                "a",
                naive_time_at(9),
                11,
                None,
                20.0,
                50.0,
                500,
                55.0,
                51.729,
                5.362,
                80,
                "1.0",
                2,
            ),
        ],
    )
    assert deduplicate(make_fleet_df(spark, *IGNORED_READINGS)).isEmpty()


def test_frozen_runs_skip_incomplete_readings_and_redeliveries(spark):
    frozen_run = (
        sent(0),
        sent(10),
        sent(20, humidity=NAN),
        sent(9000),
        sent(10, 99, co2_ppm=1),
    )
    short_run = (
        sent(9010, noise_dba=56.0),
        sent(9020, noise_dba=56.0),
        sent(9020, 9030, noise_dba=56.0),
    )
    fleet = make_fleet(spark, *frozen_run, *short_run)
    assert_same_rows(
        faults.find_frozen_runs(fleet),
        [("a", naive_time_at(0), naive_time_at(9000), 3, 500, 55.0)],
    )
    assert_same_rows(
        faults.drop_frozen_runs(fleet).select("event_time"),
        [(naive_time_at(20),), (naive_time_at(9010),), (naive_time_at(9020),)],
    )


def test_gaps_must_exceed_max_normal_interval(spark):
    fleet = make_fleet(spark, *map(sent, (0, 13.5, 13.5, 27 + MICROSECOND, 52, 77)))
    assert_same_rows(
        faults.find_gaps(fleet).select("gap_start", "gap_seconds", "missed"),
        [
            (naive_time_at(13.5), 13.5 + MICROSECOND, 1),
            (naive_time_at(27 + MICROSECOND), 25 - MICROSECOND, 1),
            (naive_time_at(52), 25.0, 2),
        ],
    )


def test_clock_skew_is_exact_median_and_correction_floors_it(spark):
    clock_behind = (
        sent(0, 9000),
        sent(10, 10 + 2 * MICROSECOND),
        sent(20, 20 + MICROSECOND),
        sent(30, 0),
    )
    clock_ahead = [
        sent(offset, 0, sensor_id="b") for offset in (30, 30 + MICROSECOND, 10**7)
    ]
    fleet = make_fleet(
        spark, *clock_behind, *clock_ahead, *[sent(30, 0, sensor_id="c")] * 6
    )
    assert_same_rows(
        clocks.estimate_skew(fleet),
        [
            ("a", 4, -1.5 * MICROSECOND, False),
            ("b", 3, 30 + MICROSECOND, True),
            ("c", 6, 30.0, False),
        ],
    )
    corrected_df = clocks.with_corrected_time(fleet.timed, fleet).filter("seq = 1")
    assert_same_rows(
        corrected_df.select("skew_micros", "corrected_time"),
        [(-2, naive_time_at(10 + 2 * MICROSECOND))],
    )


def test_far_future_timestamp_does_not_mark_subsequent_readings_late(spark):
    future_reading = sent(86400 + MICROSECOND, 0)
    fleet = make_fleet(
        spark,
        future_reading,
        sent(20),
        sent(20, 21),
        sent(5, 22),
        sent(30, 22),
        sent(29, 22),
    )
    assert_same_rows(
        clocks.find_late_arrivals(fleet).select("seq", "newest_seen", "late_seconds"),
        [(3, naive_time_at(20), 15.0), (5, naive_time_at(30), 1.0)],
    )


def test_late_counts_use_global_watermark_across_sensors(spark):
    on_time = (
        sent(0),
        sent(1000, sensor_id=None),
        sent(1300, 1000),
        sent(None, 1001),
        sent(940, 1002),
    )
    late = sent(940 - MICROSECOND, 1003, sensor_id="b"), sent(0, 1004, sensor_id="c")
    assert_same_rows(
        clocks.count_late_by_watermark(
            make_fleet_df(spark, *on_time, *late), [1, 10, 60]
        ),
        [(1, 2, 5, 0.4), (10, 1, 5, 0.2), (60, 0, 5, 0.0)],
    )


def test_arrivals_exactly_two_seconds_apart_form_one_burst(spark):
    fleet = make_fleet(
        spark, sent(0), sent(-50, 2), sent(-50, 2), sent(4 + MICROSECOND), sent(5)
    )
    assert_same_rows(
        faults.find_bursts(fleet),
        [("a", naive_time_at(0), naive_time_at(2), 3, naive_time_at(-50))],
    )


def test_spike_detection_uses_median_of_in_range_neighbours(spark):
    co2_levels = [801, 500, 500, 10000, 500, 500, 501, 500, 800, 500, 199, 500]
    fleet = make_fleet(
        spark, *(sent(10 * i, co2_ppm=level) for i, level in enumerate(co2_levels))
    )
    assert_same_rows(
        faults.find_spikes(fleet),
        [("a", naive_time_at(0), 801, 500.0), ("a", naive_time_at(100), 199, 500.0)],
    )


def test_health_report_includes_sensors_without_event_times(spark):
    fleet = make_fleet(
        spark,
        sent(0),
        sent(40),
        sent(10, 41),
        sent(10, 42),
        sent(None, 7, sensor_id="mute"),
    )
    assert_same_rows(
        faults.build_health_report(fleet),
        [
            ("a", 5, naive_time_at(42), 1, 1, 2, 3, 2, 1, -15.5),
            ("mute", 1, naive_time_at(7), 1, 0, 0, 0, 0, 0, None),
        ],
    )


def test_health_report_matches_individual_detectors_regardless_of_partitioning(spark):
    rng = random.Random(0)
    readings = []
    event_seconds = 0
    arrival_seconds = 0
    co2_level = 500
    for _ in range(1500):
        event_seconds = event_seconds + rng.choice([0, 0, 10, 10, 25])
        arrival_seconds = arrival_seconds + rng.choice([0, 2, 3])
        co2_level += rng.random() < 0.2
        humidity = rng.choice([50.0, 50.0, 50.0, None, NAN])
        readings.append(
            sent(
                event_seconds,
                arrival_seconds + rng.choice([0] * 8 + [40, -(10**6)]),
                co2_ppm=co2_level,
                humidity=humidity,
            )
        )
    fleet = Fleet(make_fleet_df(spark, *readings))
    expected = (
        fleet.timed.count() - fleet.first_copies.count(),
        faults.find_gaps(fleet).groupBy().sum("missed").first()[0],
        faults.find_frozen_runs(fleet).groupBy().sum("run_length").first()[0],
        clocks.find_late_arrivals(fleet).count(),
        faults.find_bursts(fleet).count(),
    )
    count_columns = (
        f"{name}_count" for name in ("duplicate", "missed", "stuck", "late", "burst")
    )
    assert_same_rows(
        faults.build_health_report(fleet).select(*count_columns), [expected]
    )


def test_fault_filtered_gold_uses_skew_corrected_hours(spark):
    clock_ahead = [
        sent(3600 + i, i, sensor_id="b", co2_ppm=600 + 100 * i) for i in range(2)
    ]
    fleet = make_fleet(
        spark, *map(sent, (0, 10, 20, 25)), sent(30, humidity=None), *clock_ahead
    )
    assert_same_rows(
        faults.build_fault_filtered_gold(fleet), [("residential", 8, 600.0, 55.0, 3, 2)]
    )


def test_new_discharge_cycle_requires_battery_increase_above_ten(spark):
    battery_levels = [50, 60, 255, None, 40, 51]
    fleet = make_fleet(
        spark,
        *(sent(1800 * i, battery=level) for i, level in enumerate(battery_levels)),
    )
    assert_same_rows(
        timelines.find_discharge_cycles(fleet),
        [
            ("a", naive_time_at(0), naive_time_at(7200), 50, 40, 3, 5.0),
            ("a", naive_time_at(9000), naive_time_at(9000), 51, 51, 1, None),
        ],
    )


def test_firmware_periods_are_contiguous(spark):
    versions = ["1.0", None, "1.0", "1.0 ", "", "1.0"]
    fleet = make_fleet(
        spark, *(sent(i, fw=version) for i, version in enumerate(versions))
    )
    assert_same_rows(
        timelines.find_firmware_periods(fleet).drop("sensor_id"),
        [
            (naive_time_at(0), naive_time_at(3), "1.0", 2),
            (naive_time_at(3), naive_time_at(4), "1.0 ", 1),
            (naive_time_at(4), naive_time_at(5), "", 1),
            (naive_time_at(5), None, "1.0", 1),
        ],
    )


def test_episode_requires_full_minute_of_high_impact_readings(spark):
    episode = sent(0, co2_ppm=800), sent(30, noise_dba=NAN), sent(60, noise_dba=70.0)
    interrupted = (
        sent(120 + MICROSECOND, co2_ppm=900),
        sent(150),
        sent(170, co2_ppm=900),
        sent(229, co2_ppm=900),
    )
    assert_same_rows(
        timelines.find_high_impact_episodes(make_fleet(spark, *episode, *interrupted)),
        [("a", naive_time_at(0), naive_time_at(60), 2, 800, 70.0)],
    )


def test_visits_end_on_zone_change_or_long_gap(spark):
    fleet = make_fleet(
        spark,
        *(
            sent(0),
            sent(100, location=None),
            sent(200, location={"lat": NAN, "lon": 5.0}),
            sent(300, co2_ppm=0),
        ),
        *(
            sent(600 + MICROSECOND, co2_ppm=None),
            sent(610, location=INDUSTRIAL_LOCATION),
        ),
    )
    assert_same_rows(
        timelines.find_zone_visits(fleet).select(
            "entered_at", "zone", "previous_zone", "reading_count", "avg_co2"
        ),
        [
            (naive_time_at(0), "residential", None, 2, 500.0),
            (naive_time_at(600 + MICROSECOND), "residential", "residential", 1, None),
            (naive_time_at(610), "industrial", "residential", 1, 500.0),
        ],
    )


def test_rolling_window_start_is_exclusive_at_microsecond_precision(spark):
    loud_readings = sent(100, noise_dba=90.0, co2_ppm=800), sent(
        100, 101, noise_dba=99.0
    )
    fleet = make_fleet(
        spark,
        *loud_readings,
        sent(500, co2_ppm=0),
        *map(sent, (900, 1000 - MICROSECOND, 1000, 5000)),
    )
    assert_same_rows(
        timelines.compute_rolling_exposure(fleet).drop("sensor_id"),
        [
            (naive_time_at(100), 1, 800.0, 90.0),
            (naive_time_at(900), 2, 650.0, 90.0),
            (naive_time_at(1000 - MICROSECOND), 3, 600.0, 90.0),
            (naive_time_at(1000), 3, 500.0, 55.0),
            (naive_time_at(5000), 1, 500.0, 55.0),
        ],
    )


def test_resampling_interpolates_short_gaps_only(spark):
    fleet = make_fleet(
        spark,
        sent(-30, co2_ppm=400),
        sent(90, co2_ppm=800),
        sent(120),
        sent(421),
        sent(1200),
    )
    assert_same_rows(
        timelines.resample_co2(fleet).drop("sensor_id"),
        [
            (naive_time_at(0), 500.0, 120.0),
            (naive_time_at(60), 700.0, 120.0),
            (naive_time_at(120), 500.0, 0.0),
            (naive_time_at(1200), 500.0, 0.0),
        ],
    )


def test_position_jump_must_exceed_distance_and_speed_thresholds(spark):
    def make_location(lat_offset):
        return {"lat": 51 + lat_offset, "lon": 5.0}

    gps_jitter = sent(0.001, location=make_location(0.001))
    slow_move = sent(1000, location=make_location(0.1))
    invalid_positions = sent(1001, location=make_location(900)), sent(
        1002, location=make_location(NAN)
    )
    fleet = make_fleet(
        spark,
        sent(0, location=make_location(0)),
        gps_jitter,
        slow_move,
        *invalid_positions,
        sent(1010, location=make_location(1.1)),
    )
    metres_per_degree = 6_371_000 * math.pi / 180
    assert_same_rows(
        faults.find_position_jumps(fleet),
        [
            (
                "a",
                naive_time_at(1000),
                naive_time_at(1010),
                52.1,
                5.0,
                metres_per_degree,
                metres_per_degree / 10,
            )
        ],
    )
