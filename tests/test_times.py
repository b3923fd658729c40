import re
from contextlib import suppress
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from sensorlake.cluster import session_settings
from sensorlake.functions import times
from tests.compare import collect_tuples
from tests.samples import make_df

VALID_TIMESTAMPS = {
    "2025-03-10 08:00:05": datetime(2025, 3, 10, 8, 0, 5),
    "2025-03-10T08:00:05.250000Z": datetime(2025, 3, 10, 8, 0, 5, 250000),
    "2025-03-10 08:00:05.1234567": datetime(2025, 3, 10, 8, 0, 5, 123456),
    "2025-03-10T00:30:00+01:00": datetime(2025, 3, 9, 23, 30),
    "2025-03-10T08:00:05.5-0530": datetime(2025, 3, 10, 13, 30, 5, 500000),
    "2025-03-10T08:00+01": datetime(2025, 3, 10, 7),
    "2025-03-10T08:15Z": datetime(2025, 3, 10, 8, 15),
    "2025-03-10 08:15": datetime(2025, 3, 10, 8, 15),
    "2025-03-10": datetime(2025, 3, 10),
    " 2025-03-10 08:00:05.25\t\n": datetime(2025, 3, 10, 8, 0, 5, 250000),
    "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
    "2024-02-29 00:00:00": datetime(2024, 2, 29),
    "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
}
# Synthetic malformed timestamps.
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "now",
        "epoch",
        "2025",
        "2025-03",
        "12:30",
        "T12:30:00",
        "1743620328",
        "10/03/2025 08:00",
    ),
    *(
        "2025-02-30 08:00:00",
        "2025-13-01",
        "2025-03-10 25:00:00",
        "2025-03-10 08:61:00",
        "2025-3-1 8:00:00",
    ),
    *(
        "2025-03-10 08:00:05 CET",
        "2025-03-10 08:00:05ZZ",
        "2025-03-10T08:00:05+25:00",
        "2025-03-10 junk",
    ),
]


@pytest.fixture(params=["UTC", "Europe/Amsterdam", "Asia/Kathmandu"], autouse=True)
def session_time_zone(spark, request):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parses_iso_timestamps_and_returns_null_for_invalid_input(spark):
    input_df = make_df(
        spark,
        "text string",
        ({"text": text} for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]),
    )
    parsed_df = input_df.select("text", times.parse_time(col("text")).alias("instant"))
    assert dict(collect_tuples(parsed_df)) == VALID_TIMESTAMPS | dict.fromkeys(
        INVALID_TIMESTAMPS
    )


def test_single_character_mutations_parse_to_null_unless_still_valid_iso(spark):
    iso_pattern = re.compile(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)?)?"
    )

    def parse_with_python(text):
        with suppress(ValueError):
            timestamp = datetime.fromisoformat(
                text.strip() if iso_pattern.fullmatch(text.strip()) else "junk"
            )
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )

    expected = {
        text: parse_with_python(text)
        for valid_text in (
            "2025-03-10 08:00:05",
            "2025-03-10T08:00:05.25Z",
            "2025-03-10T08:00:05+01:00",
        )
        for position, inserted_char, deleted_count in product(
            range(len(valid_text) + 1), ["", *"1 -+:.TZx"], (0, 1)
        )
        for text in [
            valid_text[:position]
            + inserted_char
            + valid_text[position + deleted_count :]
        ]
    }
    input_df = make_df(spark, "text string", ({"text": text} for text in expected))
    assert (
        dict(
            collect_tuples(
                input_df.select("text", times.parse_time(col("text")).alias("instant"))
            )
        )
        == expected
    )


def test_calendar_fields_use_utc(spark):
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 0, 50),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    calendar_df = make_df(
        spark, "t timestamp", ({"t": timestamp} for timestamp in timestamps)
    ).select(
        times.utc_hour("t").alias("hour"),
        times.utc_date("t").alias("date"),
        times.utc_week_start("t").alias("monday"),
        times.is_weekend("t").alias("weekend"),
        times.floor_time("t", 5 * times.MINUTE).alias("tick"),
        times.format_iso("t").alias("text"),
    )
    pre_epoch_iso = "1969-12-31T23:59:59.999999Z"
    assert collect_tuples(calendar_df) == [
        (
            2,
            date(2025, 3, 30),
            date(2025, 3, 24),
            True,
            datetime(2025, 3, 30, 2, 30),
            "2025-03-30T02:30:00.000050Z",
        ),
        (
            23,
            date(1969, 12, 31),
            date(1969, 12, 29),
            False,
            datetime(1969, 12, 31, 23, 55),
            pre_epoch_iso,
        ),
    ]


def test_local_hour_follows_daylight_saving(spark):
    timestamps = [
        datetime(2025, 3, 30, 0, 59),
        datetime(2025, 3, 30, 1),
        datetime(2025, 10, 26, 1),
        None,
    ]
    input_df = make_df(
        spark, "t timestamp", ({"t": timestamp} for timestamp in timestamps)
    )
    assert collect_tuples(
        input_df.select(times.local_hour("t", "Europe/Brussels"))
    ) == [(1,), (3,), (2,), (None,)]
