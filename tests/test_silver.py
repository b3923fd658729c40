from datetime import date

import pytest

from sensorlake.operators.gold import summarise_by_window, build_gold
from sensorlake.operators.silver import summarise_cleaning_outcomes, build_silver
from sensorlake.rules import DEFAULT_RULES, OpenRange, Rules
from tests.compare import assert_same_rows, records
from tests.samples import INF, NAN, SAMPLE_READING, naive_time_at, bronze

LABEL_CASES = [
    ({"timestamp": "2024-01-01 04:59:59"}, {"hour": 4, "time_of_day": "night"}),
    ({"timestamp": "2024-01-01 05:00:00"}, {"time_of_day": "morning"}),
    ({"timestamp": "2024-01-01T11:59:59.999999Z"}, {"time_of_day": "morning"}),
    ({"timestamp": "2024-01-01 12:00:00"}, {"time_of_day": "afternoon"}),
    ({"timestamp": "2024-01-01 17:00:00"}, {"time_of_day": "evening"}),
    ({"timestamp": "2024-01-01 21:00:00"}, {"time_of_day": "night"}),
    (
        {"timestamp": "no clock"},
        {"timestamp_parsed": None, "hour": None, "time_of_day": "night"},
    ),
    ({"timestamp": None}, {"hour": None, "time_of_day": "night"}),
    ({"temperature_c": 999.0}, {"pollution_category": "Clean & Quiet"}),
    ({"co2_ppm": 400.0}, {"pollution_category": "Moderate"}),
    ({"noise_db": 50.0}, {"pollution_category": "Moderate"}),
    ({"co2_ppm": 800.0}, {"pollution_category": "High Impact"}),
    ({"noise_db": 70.0}, {"pollution_category": "High Impact"}),
    ({"latitude": 51.728}, {"zone": "residential"}),
    ({"latitude": 51.728, "longitude": 5.365}, {"zone": "industrial"}),
    ({"latitude": 51.726, "longitude": 5.366}, {"zone": "industrial"}),
    ({"latitude": 51.731, "longitude": 5.368}, {"zone": "construction"}),
    ({"longitude": 5.3645}, {"zone": "unknown"}),
    ({"latitude": 999.0}, {"zone": "unknown"}),
    ({"latitude": INF}, {"zone": "unknown"}),
]


def test_assigns_labels_at_boundary_values(spark):
    silver_rows = records(
        build_silver(bronze(spark, *(overrides for overrides, _ in LABEL_CASES)))
    )
    for row, (overrides, expected_labels) in zip(silver_rows, LABEL_CASES, strict=True):
        assert row == row | SAMPLE_READING | overrides | expected_labels


def test_incomplete_and_out_of_range_readings_are_dropped(spark):
    incomplete = [
        {column: value} for column in list(SAMPLE_READING)[1:] for value in (None, NAN)
    ]
    out_of_range = [
        {"co2_ppm": 0.0},
        {"co2_ppm": 10000.0},
        {"co2_ppm": INF},
        {"noise_db": 10.0},
        {"noise_db": 150.0},
    ]
    assert build_silver(
        bronze(spark, *incomplete, *out_of_range, dict.fromkeys(SAMPLE_READING))
    ).isEmpty()


def test_cleaning_outcomes_report_first_failed_check(spark):
    bronze_df = bronze(
        spark,
        {},
        {"co2_ppm": 0.0, "latitude": NAN},
        {"co2_ppm": 0.0, "noise_db": 0.0},
        {"noise_db": 150.0},
        dict.fromkeys(SAMPLE_READING),
    )
    outcomes = "kept", "incomplete", "co2_range", "noise_range"
    expected_dated_rows = [(date(2025, 4, 3), outcome, 1, 0.25) for outcome in outcomes]
    assert_same_rows(
        summarise_cleaning_outcomes(bronze_df),
        [*expected_dated_rows, (None, "incomplete", 1, 1.0)],
    )


def test_gold_aggregates_across_dates_and_keeps_null_hour_unlike_window_summary(spark):
    silver_df = build_silver(
        bronze(
            spark,
            {},
            {},
            {"timestamp": "2025-04-04 08:59:59", "co2_ppm": 402.0},
            {"timestamp": ""},
        )
    )
    assert_same_rows(
        build_gold(silver_df),
        [("residential", 8, 400.0, 49.0, 3), ("residential", None, 399.0, 49.0, 1)],
    )
    assert_same_rows(
        summarise_by_window(silver_df),
        [
            ("residential", naive_time_at(0), naive_time_at(3600), 399.0, 49.0, 2),
            ("residential", naive_time_at(86400), naive_time_at(90000), 402.0, 49.0, 1),
        ],
    )


def test_rules_load_from_json_with_defaults_for_omitted_keys(spark):
    rules = Rules.from_json(
        """{"co2_range": {"above": 0, "below": 1000}, "pollution_levels": [],
            "day_bands": [{"name": "rush", "start_hour": 8, "end_hour": 9}],
            "zone_boxes": [{"name": "town", "lat_min": 51, "lat_max": 52, "lon_min": 5, "lon_max": 6}]}"""
    )
    assert rules.noise_range == DEFAULT_RULES.noise_range
    silver_df = build_silver(bronze(spark, {}, {"co2_ppm": 1000.0}), rules)
    assert_same_rows(
        silver_df.select("time_of_day", "pollution_category", "zone"),
        [("rush", "High Impact", "town")],
    )


def test_invalid_rules_are_rejected():
    with pytest.raises(ValueError, match="unknown rule"):
        Rules.from_json('{"co2_limit": 1000}')
    with pytest.raises(ValueError, match="drop every reading"):
        Rules(noise_range=OpenRange(150, 10))
