import threading
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake import schemas
from sensorlake.jobs.dashboard import Dashboard
from sensorlake.jobs.inspection import LakeInspector
from sensorlake.jobs.layers import rebuild_layers
from sensorlake.operators.gold import build_gold
from sensorlake.operators.silver import build_silver
from sensorlake.plans import dashboard as queries
from sensorlake.plans.inputs import load_silver
from sensorlake.plans.layers import bronze_decode
from sensorlake.sources.files import OutputFolder
from sensorlake.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, records, run_sql, collect_tuples
from tests.samples import bronze

READINGS = {}, {}, {"timestamp": None}, {"latitude": 51.727, "co2_ppm": 900.0}


@pytest.fixture
def layers(spark, tmp_path):
    silver = VersionedTable(spark, str(tmp_path / "silver"), schemas.SILVER)
    gold = VersionedTable(spark, str(tmp_path / "gold"), schemas.GOLD)
    rebuild_layers(bronze(spark, *READINGS), silver, gold)
    return gold, silver


def test_zone_filter_applies_to_all_panels_except_headline_and_zone_list(layers):
    with closing(Dashboard(*layers)) as dashboard:
        panels = dashboard.snapshot().all_panels(["residential", "Industrial"])
        assert_same_rows(panels["zones"], [("residential",), ("industrial",)])
        assert_same_rows(panels["headline"], [(4, 2, 1)])
        assert_same_rows(
            panels["series"].drop("zone"),
            [("avg_co2", 8, 1, 399.0), ("avg_noise", 8, 1, 49.0)],
        )
        assert_same_rows(panels["records"], [("residential", 3)])
        assert_same_rows(
            panels["table"].select("position", "hour", "total_records"),
            [(1, None, 4), (2, 8, 4)],
        )
        assert panels["map_points"].count() == 3
        non_empty_panels = [
            name
            for name, panel in dashboard.snapshot().all_panels([]).items()
            if not panel.isEmpty()
        ]
        assert non_empty_panels == ["zones", "headline"]


def test_map_excludes_zones_missing_from_gold(spark, layers):
    gold, silver = layers
    silver.append(build_silver(bronze(spark, {}, {"latitude": 0.0})))
    with closing(Dashboard(gold, silver)) as dashboard:
        points_df = dashboard.snapshot().map_points()
        assert_same_rows(
            points_df.groupBy("zone").count(), [("residential", 4), ("industrial", 1)]
        )


def test_snapshot_refreshes_after_one_minute_or_on_demand(spark, layers):
    (gold, silver), now = layers, [0.0]
    with closing(Dashboard(gold, silver, clock=lambda: now[0])) as dashboard:

        def get_total_at(seconds):
            now[0] = seconds
            return dashboard.snapshot().headline().first()["total_records"]

        assert get_total_at(0) == 4
        rebuild_layers(bronze(spark, {}), silver, gold)
        assert (get_total_at(59.9), get_total_at(60)) == (4, 1)
        rebuild_layers(bronze(spark), silver, gold)
        dashboard.refresh()
        assert get_total_at(61) == 0


def test_live_reads_see_only_committed_versions_during_gold_write(
    spark, tiny_data, monkeypatch
):
    write = OutputFolder.write
    refresh = Dashboard.refresh
    refreshed = threading.Semaphore(0)
    wait_results = []

    def write_with_uncommitted_file(folder, writer):
        if "/gold/" in folder.path and not folder.name.endswith("_"):
            # Leave synthetic rows that belong to no committed version in the directory until two more reads complete.
            uncommitted_file = Path(
                folder.path.removeprefix("file:"), "part-stray.parquet"
            )
            uncommitted_file.parent.mkdir()
            pq.write_table(pa.table({"record_count": [10**6]}), uncommitted_file)
            while refreshed.acquire(blocking=False):
                pass
            wait_results.append(
                refreshed.acquire(timeout=60) and refreshed.acquire(timeout=60)
            )
            uncommitted_file.unlink()
        write(folder, writer)

    monkeypatch.setattr(OutputFolder, "write", write_with_uncommitted_file)
    monkeypatch.setattr(
        Dashboard,
        "refresh",
        lambda dashboard: (refresh(dashboard), refreshed.release())[0],
    )
    live_reads = records(
        queries.dashboard_live_reads(spark, tiny_data).orderBy("load_no")
    )
    committed_totals = [
        0,
        *(row["total_records"] for row in live_reads if row["streams"] == "caught up"),
    ]
    assert wait_results == [True] * (len(committed_totals) - 1)
    assert (
        committed_totals == sorted(set(committed_totals))
        and committed_totals[-1]
        == build_silver(bronze_decode(spark, tiny_data)).count()
    )
    for row in live_reads:
        assert (
            row["total_records"]
            in committed_totals[row["load_no"] - 1 : row["load_no"] + 1]
            and row["age_seconds"] < 60
        )


def test_refresh_loop_sleeps_for_remainder_of_interval(layers):
    now, sleep_durations = [0.0], []
    with closing(Dashboard(*layers, clock=lambda: now[0])) as dashboard:
        for busy_seconds, _ in zip(
            (10, 70, 0), dashboard.renewals(sleep_durations.append)
        ):
            now[0] += busy_seconds
    assert sleep_durations == [50, 0]


def test_inspection_shows_where_gold_lags(spark):
    bronze_df = bronze(spark, *READINGS, *[{"co2_ppm": None}] * 20)
    inspector = LakeInspector(
        bronze_df,
        build_silver(bronze_df),
        build_gold(build_silver(bronze(spark, {}, {"timestamp": None}))),
    )
    assert_same_rows(
        inspector.side_by_side(),
        [
            ("residential", 8, 2, 3, 1, 24),
            ("residential", None, 1, 3, 1, 24),
            ("industrial", 8, 1, 1, None, 24),
        ],
    )
    previews = inspector.previews()
    assert [len(records(preview_df)) for preview_df in previews.values()] == [
        20,
        20,
        4,
        2,
        3,
        4,
        2,
    ]
    expected = [
        (1, "industrial", 8, 1),
        (2, "residential", None, 1),
        (3, "residential", 8, 2),
    ]
    assert collect_tuples(previews["silver_counts_by_zone_and_hour"]) == expected


def test_co2_preview_matches_first_rows_of_full_sort(spark, tiny_data):
    silver_rows = collect_tuples(
        load_silver(spark, tiny_data).select("zone", "hour", "co2_ppm")
    )
    silver_rows.sort(key=lambda row: (row[0], -1 if row[1] is None else row[1]))
    preview = collect_tuples(queries.silver_co2_preview(spark, tiny_data))
    assert [row[:3] for row in preview] == [
        (position, *row[:2]) for position, row in enumerate(silver_rows[:20], 1)
    ]
    for row in preview:
        silver_rows.remove(row[1:])


def test_sorted_queries_match_reference_sql_order(spark, tiny_data):
    expected = [row[:2] for row in run_sql(tiny_data, queries.GOLD_SORTED_SQL)[1]]
    for query in (queries.gold_sorted, queries.count_by_zone_hour):
        assert [row[:2] for row in collect_tuples(query(spark, tiny_data))] == expected
