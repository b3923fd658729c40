"""Tests for the trend reports against hand-calculated expected values."""

import math
from datetime import date, datetime

from sensorlake import schemas
from sensorlake.operators import trends
from sensorlake.operators.gold import summarise_by_window
from sensorlake.operators.silver import build_silver
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import bronze, make_df


def test_peak_hours_tie_at_six_decimals_and_exclude_null_hour(spark):
    avg_co2_by_hour = {None: 999.0, 1: 500.0, 2: 500.0000004, 3: 500.000001, 4: 100.0}
    rows = [
        {"zone": "park", "hour": hour, "avg_co2": avg_co2, "avg_noise": 40.0}
        for hour, avg_co2 in avg_co2_by_hour.items()
    ]
    gold_df = make_df(spark, schemas.GOLD, [*rows, rows[1] | {"zone": "harbour"}])
    ranked_hours = {}
    for zone, metric, direction, _, hour, _ in sorted(
        collect_tuples(trends.find_extreme_hours(gold_df))
    ):
        ranked_hours.setdefault((zone, metric, direction), []).append(hour)
    assert ranked_hours["park", "avg_co2", "highest"] == [3, 1, 2] and ranked_hours[
        "park", "avg_co2", "lowest"
    ] == [4, 1, 2]
    assert (
        ranked_hours["park", "avg_noise", "highest"]
        == ranked_hours["park", "avg_noise", "lowest"]
        == [1, 2, 3]
    )
    assert (
        ranked_hours["harbour", "avg_co2", "lowest"] == [1] and len(ranked_hours) == 8
    )


def test_category_shares_cover_four_grouping_levels_and_count_null_timestamps_as_night(
    spark,
):
    null_timestamp_reading = {"timestamp": None, "latitude": 0.0, "noise_db": 70.0}
    silver_df = build_silver(
        bronze(spark, {}, {}, {"co2_ppm": 400.0}, null_timestamp_reading)
    )
    clean = ("Clean & Quiet", 2)
    moderate = ("Moderate", 1)
    high = ("High Impact", 1)
    morning_groups = (
        ("residential", "morning"),
        ("residential", "all"),
        ("all", "morning"),
    )
    night_groups = ("unknown", "night"), ("unknown", "all"), ("all", "night")
    assert_same_rows(
        trends.compute_category_shares(silver_df),
        [
            *(
                (*group, *category_count, category_count[1] / 3)
                for group in morning_groups
                for category_count in (clean, moderate)
            ),
            *((*group, *high, 1.0) for group in night_groups),
            *(
                ("all", "all", *category_count, category_count[1] / 4)
                for category_count in (clean, moderate, high)
            ),
        ],
    )


def test_daily_noise_rounds_percentile_ranks_up(spark, at_any_size):
    base_levels = [20.0, *[30.0] * 7, 40.0, 60.0]
    levels_by_time = {
        "2025-04-03T23:59:59": base_levels,
        "2025-04-04": [*base_levels, 50.0],
        None: [140.0],
    }
    readings = (
        {"timestamp": time, "noise_db": level}
        for time, levels in levels_by_time.items()
        for level in levels
    )
    assert_same_rows(
        trends.summarise_daily_noise(build_silver(bronze(spark, *readings))).drop(
            "zone"
        ),
        [
            (
                date(2025, 4, 3),
                10 * math.log10(1_017_100 / 10),
                33.0,
                20.0,
                40.0,
                60.0,
                10,
            ),
            (
                date(2025, 4, 4),
                10 * math.log10(1_117_100 / 11),
                380 / 11,
                30.0,
                50.0,
                60.0,
                11,
            ),
        ],
    )


def test_anomalous_hour_requires_seven_baseline_days_in_two_weeks_and_abs_z_score_above_two(
    spark,
):
    def make_series(hour, baseline_days, last_level):
        co2_by_day = dict.fromkeys(baseline_days, 400.0) | {20: last_level}
        return [
            {"timestamp": f"2025-04-{day:02d} {hour:02d}:30:00", "co2_ppm": level}
            for day, level in co2_by_day.items()
        ]

    baseline_week = range(6, 13)
    at_threshold = make_series(1, baseline_week, 402.0)
    stale_baseline = make_series(2, range(5, 12), 900.0)
    silver_df = build_silver(
        bronze(
            spark, *at_threshold, *stale_baseline, *make_series(3, baseline_week, 397.5)
        )
    )
    anomalies_df = trends.find_anomalous_hours(summarise_by_window(silver_df)).drop(
        "zone"
    )
    assert_same_rows(
        anomalies_df, [(datetime(2025, 4, 20, 3), 397.5, 7, 400.0, 1.0, -2.5)]
    )


def test_lden_uses_local_time_and_requires_all_three_periods(spark):
    # After the evening and night penalties are applied, all three periods on 3 April equal 60 dB.
    noise_by_time = {
        "03T06:59": 50.0,
        "03T07:00": 60.0,
        "03T18:59": 60.0,
        "03T19:00": 55.0,
        "03T23:00": 50.0,
    }
    noise_by_time["04T00:00"] = 45.0
    readings = (
        {"timestamp": f"2025-04-{time}+02:00", "noise_db": level}
        for time, level in noise_by_time.items()
    )
    assert_same_rows(
        trends.compute_lden(
            build_silver(bronze(spark, *readings)), "Europe/Amsterdam"
        ).drop("zone"),
        [
            (date(2025, 4, 3), 60.0, 55.0, 50.0, 60.0, 5),
            (date(2025, 4, 4), None, None, 45.0, None, 1),
        ],
    )
