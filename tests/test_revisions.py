"""Tests for backfills, retractions, retention and schema evolution on live tables, using synthetic messages."""

from datetime import UTC, date, datetime

import pytest

from sensorlake import schemas
from sensorlake.jobs.revisions import DateRange, RevisableSilver
from sensorlake.operators.gold import build_gold
from sensorlake.rules import OpenRange, Rules
from sensorlake.sources.lake import Lake, open_layer_table
from sensorlake.sources.messages import LogSource
from sensorlake.sources.tables import Table
from sensorlake.streaming.runner import Run, await_queries
from sensorlake.streaming.stages import StreamingPipeline, retract, start_ingest
from tests.compare import assert_same_rows, collect_tuples
from tests.crashes import simulate_crash_before_commit, crash_while_writing
from tests.samples import SAMPLE_READING, messages, make_payload

TWO_DAY_RANGE = DateRange(date(2025, 3, 17), date(2025, 3, 18))
STATION_COORDINATES = SAMPLE_READING["latitude"], SAMPLE_READING["longitude"]


class LakeHarness:
    """Test harness for a message log and its downstream lake. Readings are identified by their CO2 level."""

    def __init__(self, spark, folder):
        self.log = Table(spark, str(folder / "log"), schemas.MESSAGES)
        self.lake = Lake(spark, str(folder / "the lake"))
        self.chain = StreamingPipeline(
            LogSource(self.log.path, messages_per_batch=None), self.lake
        )
        self.archive = str(folder / "archive")

    def ingest(self, *payloads, **options):
        self.log.append(messages(self.log.spark, *payloads).coalesce(1))
        bronze = self.lake.bronze()
        await_queries(
            start_ingest(
                self.chain.source, bronze.table, Run(bronze.checkpoint), **options
            )
        )

    def silver(self):
        return RevisableSilver(self.lake.silver().table)

    def gold(self):
        return self.lake.gold().table.read()

    def assert_caught_up_with(self, *expected_levels):
        self.chain.catch_up()
        assert get_co2_levels(self.silver().table) == list(expected_levels)
        assert_same_rows(self.gold(), build_gold(self.silver().table.read()))


@pytest.fixture
def town(spark, tmp_path):
    return LakeHarness(spark, tmp_path)


def reading_payload(day_time, level, **overrides):
    return make_payload(
        timestamp=day_time and f"2025-03-{day_time}", co2_ppm=level, **overrides
    )


def get_co2_levels(table):
    return sorted(level for (level,) in collect_tuples(table.read().select("co2_ppm")))


def test_backfill_overwrites_only_its_date_range_and_can_empty_a_date(town):
    town.ingest(
        reading_payload("16", 901),
        reading_payload("17", 902),
        reading_payload("19T00:30+01:00", 903),
        reading_payload("18", 400),
    )
    town.ingest(reading_payload("19", 904), reading_payload(None, 905))
    bronze = town.lake.bronze().table
    silver = town.lake.silver().table
    town.silver().backfill(bronze)
    initial_files = set(collect_tuples(silver.data_files()))
    for _ in range(2):
        town.silver().backfill(
            bronze, TWO_DAY_RANGE, Rules(co2_range=OpenRange(0, 500))
        )
    assert len(initial_files & set(collect_tuples(silver.data_files()))) == 3
    town.assert_caught_up_with(400, 901, 904, 905)


def test_streams_process_exactly_the_rows_not_covered_by_backfill(town):
    town.ingest(reading_payload("17", 101), reading_payload("20", 102))
    town.assert_caught_up_with(101, 102)
    # Bronze is ahead of Silver when the backfill runs.
    town.ingest(
        reading_payload("17", 103),
        reading_payload("20", 104),
        reading_payload(None, 105),
    )
    town.lake.bronze().table.compact()
    town.silver().backfill(town.lake.bronze().table, TWO_DAY_RANGE)
    assert get_co2_levels(town.silver().table) == [101, 102, 103]
    town.ingest(reading_payload("17", 106))
    town.assert_caught_up_with(*range(101, 107))
    simulate_crash_before_commit(town.lake.silver().checkpoint)
    town.assert_caught_up_with(*range(101, 107))


def test_retraction_recovers_from_crashes_and_applies_to_late_data(town):
    other_location = {"latitude": 51.7291}
    town.ingest(
        *[reading_payload("17", 101)] * 2,
        reading_payload("18T23:59:59", 102),
        reading_payload("19", 201),
        reading_payload(None, 202),
    )
    town.chain.catch_up()
    town.ingest(
        reading_payload("18", 103), reading_payload("18", 203, **other_location)
    )
    bronze_files = set(collect_tuples(town.lake.bronze().table.data_files()))
    for crash_point in ("_history", "_withdrawn"):
        with crash_while_writing(crash_point):
            retract(town.lake, *STATION_COORDINATES, TWO_DAY_RANGE)
    for _ in range(2):
        retract(town.lake, *STATION_COORDINATES, TWO_DAY_RANGE)
    assert (
        town.silver().revision == 1
        and set(collect_tuples(town.lake.bronze().table.data_files())) == bronze_files
    )
    assert town.gold().groupBy().sum("record_count").first()[0] == 3

    town.ingest(
        reading_payload("17", 104), reading_payload("17", 0), reading_payload("16", 204)
    )
    town.assert_caught_up_with(201, 202, 203, 204)
    assert get_co2_levels(town.silver().withdrawn) == [101, 101, 102, 103, 104]


def test_retention_counts_readings_exactly_once_despite_crashes_and_late_data(town):
    town.ingest(
        reading_payload("16T08:00", 100),
        reading_payload("17T08:29", 200),
        reading_payload("17T08:30", 300),
        reading_payload(None, 900),
    )
    town.chain.catch_up()
    gold_before = collect_tuples(town.gold())
    cutoff = datetime(2025, 3, 17, 8, 30, tzinfo=UTC)
    for crash_point in ("_history", "/archive"):
        with crash_while_writing(crash_point):
            town.silver().expire(cutoff, town.archive)
        assert_same_rows(town.silver().gold().select(town.gold().columns), gold_before)

    town.ingest(reading_payload("16T08:10", 400))
    town.chain.catch_up()
    for _ in range(2):
        town.silver().expire(cutoff, town.archive)
    town.chain.catch_up()
    assert get_co2_levels(town.silver().table) == [300, 900]
    rebuilt_gold_df = town.silver().gold().drop("zone", "avg_noise")
    assert_same_rows(
        rebuilt_gold_df, [(8, 250.0, 4, 1, 3, 2), (None, 900.0, 1, 1, 0, 0)]
    )
    assert_same_rows(
        town.gold().drop("zone", "avg_noise"), [(8, 250.0, 4), (None, 900.0, 1)]
    )
    with pytest.raises(ValueError, match="archive is"):
        town.silver().expire(cutoff, f"{town.archive}-misspelt")
    for date_range in (None, TWO_DAY_RANGE):
        with pytest.raises(ValueError, match="are archived"):
            town.silver().backfill(town.lake.bronze().table, date_range)


def test_gold_is_built_from_archive_when_all_silver_rows_have_expired(town):
    town.ingest(reading_payload("16T08:00", 100))
    town.silver().backfill(town.lake.bronze().table)
    town.silver().expire(datetime(2026, 1, 1, tzinfo=UTC), town.archive)
    town.chain.catch_up()
    assert get_co2_levels(town.silver().table) == [] and collect_tuples(
        town.gold().select("avg_co2")
    ) == [(100.0,)]


def test_schema_evolution_applies_to_new_rows_without_breaking_readers(spark, town):
    town.ingest(reading_payload("16", 101, battery=1, fw="old"))
    town.chain.catch_up()
    extended_payloads = reading_payload("16", 102, battery=2, fw=7), reading_payload(
        "16", 103, battery=3.0
    )
    town.ingest(*extended_payloads, add_fields="battery int, fw string")
    town.ingest(reading_payload("16", 104, battery=2**31, fw="new"))
    town.assert_caught_up_with(101, 102, 103, 104)

    reopened_table = open_layer_table(spark, "bronze", town.lake.bronze().table.path)
    expected = [
        (101.0, None, None),
        (102.0, 2, "7"),
        (103.0, None, None),
        (104.0, None, "new"),
    ]
    assert_same_rows(reopened_table.read().select("co2_ppm", "battery", "fw"), expected)
    assert_same_rows(
        spark.read.parquet(reopened_table.compact()).select("co2_ppm", "battery", "fw"),
        expected,
    )
    for conflicting_field in ("battery string", "FW string", "co2_ppm int"):
        with pytest.raises(ValueError, match="already has"):
            reopened_table.widen(conflicting_field)
