"""End-to-end CLI tests on local directories. All messages, including malformed ones, are synthetic."""

import json

import pytest

from sensorlake import schemas
from sensorlake.cli import main
from sensorlake.jobs.device_feed import DeviceFeed
from sensorlake.jobs.layers import IncrementalGold
from sensorlake.plans.feeds import DEVICE_MESSAGES_TO_GOLD_SQL
from sensorlake.sources.lake import Lake
from sensorlake.sources.versioned import VersionedTable
from sensorlake.streaming.alerts import outages_table
from sensorlake.streaming.monitor import open_progress_table
from sensorlake.streaming.upserts import open_uploads_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.samples import (
    naive_time_at,
    make_fleet_df,
    make_df,
    make_message,
    messages,
    make_payload,
    sent,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout and expands ``~`` to a temp directory holding a small message log."""
    log_df = messages(
        spark,
        make_payload(),
        make_payload(co2_ppm=1200),
        make_payload(co2_ppm="401"),
        b"{made-up junk",
    )
    log_df.write.parquet(str(tmp_path / "log"))

    def run_command(line):
        main([arg.replace("~", str(tmp_path)) for arg in line.split()])
        return capsys.readouterr().out

    return run_command


def test_lake_is_loaded_inspected_reset_and_rebuilt_with_new_rules(
    spark, tmp_path, run
):
    lake = Lake(spark, str(tmp_path / "lake"))
    run("run --log ~/log --root ~/lake --once")
    assert_same_rows(lake.gold().table.read().select("avg_co2"), [(799.5,)])
    assert "1 after" in run("compact silver --root ~/lake")
    assert "counts_side_by_side" in run("inspect --root ~/lake")
    run("dashboard --root ~/lake --zones residential --output ~/panels")
    assert_same_rows(spark.read.parquet(str(tmp_path / "panels/headline")), [(2, 1, 1)])

    (tmp_path / "rules.json").write_text('{"co2_range": {"above": 0, "below": 1000}}')
    assert "silver, gold" in run("reset silver --root ~/lake")
    run("enrich --root ~/lake --rules ~/rules.json --once")
    run("summarise --root ~/lake --once")
    assert_same_rows(lake.gold().table.read().select("avg_co2"), [(399.0,)])


def test_stages_accept_custom_paths_and_bronze_supports_replay_and_backfill(
    spark, tmp_path, run
):
    run("ingest --log ~/log --bronze ~/first --checkpoint ~/c0 --keep-source --once")
    run("replay --bronze ~/first --log ~/again --topic copy")
    run("ingest --log ~/again --topics copy --bronze ~/bronze --checkpoint ~/c1 --once")
    run("enrich --bronze ~/bronze --silver ~/silver --checkpoint ~/c2 --once")
    run("summarise --silver ~/silver --gold ~/gold --checkpoint ~/c3 --once")
    assert_same_rows(
        VersionedTable(spark, str(tmp_path / "gold"), schemas.GOLD)
        .read()
        .select("record_count"),
        [(2,)],
    )

    run("backfill --bronze ~/bronze --silver ~/dated --dates 2025-04-03 2025-04-04")
    run("summarise --silver ~/dated --gold ~/dated-gold --checkpoint ~/c4 --once")
    run("dashboard --silver ~/dated --gold ~/dated-gold --output ~/panels")
    assert spark.read.parquet(str(tmp_path / "panels/map_points")).count() == 2
    output = run("inspect --bronze ~/bronze --silver ~/dated --gold ~/dated-gold")
    assert "|residential|8|2|2|2|4|" in output.replace(" ", "")


def test_ingest_enforces_batch_size_limit_on_oversized_file(spark, tmp_path, run):
    messages(spark, *[make_payload()] * 250).coalesce(1).write.parquet(
        str(tmp_path / "long")
    )
    run(
        "ingest --log ~/long --bronze ~/bronze --checkpoint ~/c --messages-per-batch 100 --once"
    )
    commits = [
        path.read_text().splitlines()[1:]
        for path in tmp_path.glob("bronze/_spark_metadata/[0-9]")
    ]
    batch_sizes = [
        spark.read.parquet(*(json.loads(line)["path"] for line in lines)).count()
        for lines in commits
    ]
    assert max(batch_sizes) <= 100 and sum(batch_sizes) == 250


def test_refreshing_dashboard_reflects_retracted_and_expired_readings(
    spark, tmp_path, run
):
    messages(spark, make_payload(latitude=51.727)).write.mode("append").parquet(
        str(tmp_path / "log")
    )
    run("run --log ~/log --root ~/lake --once")
    run("retract --root ~/lake --position 51.727 5.362 --dates 2025-04-03 2025-04-03")
    run("expire --root ~/lake --before 2025-05-01 --archive ~/archive")
    run("run --log ~/log --root ~/lake --once")
    run("dashboard --root ~/lake --output ~/panels --every 0 --times 4")
    snapshot_dirs = sorted(path.parent for path in tmp_path.glob("panels/*/_SUCCESS"))
    assert [int(snapshot_dir.name[:10]) for snapshot_dir in snapshot_dirs] == [2, 3, 4]
    assert_same_rows(
        spark.read.parquet(str(snapshot_dirs[-1] / "headline")), [(2, 1, 1)]
    )
    assert spark.read.parquet(str(snapshot_dirs[-1] / "map_points")).isEmpty()


def test_device_feed_is_monitored_and_ingested_across_restarts(spark, tmp_path, run):
    for message_id, (seconds, payload) in enumerate(
        [(0, make_payload(sensor_id="a", co2_ppm=400.5)), (301, b"{made-up junk")]
    ):
        row = {
            "message_id": message_id,
            "topic": "town/sensors/air/a",
            "received_at": naive_time_at(seconds),
            "payload": payload,
        }
        make_df(spark, schemas.DEVICE_MESSAGES, [row]).write.mode("append").parquet(
            str(tmp_path / "devices")
        )
        run(
            "device-readings --messages ~/devices --readings ~/readings --checkpoint ~/c1 --once"
        )
        run("watch outages --readings ~/readings --output ~/outages --once")
        run("bridge --messages ~/devices --log ~/bridged --checkpoint ~/c2 --once")
        run("ingest --log ~/bridged --root ~/lake --once")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "readings")).select("seq", "co2_ppm"),
        [(0, None), (1, None)],
    )
    assert_same_rows(
        outages_table(spark, str(tmp_path / "outages/table")).read(),
        [("a", naive_time_at(0), naive_time_at(301))],
    )
    assert ("sensor-data", b"a", b"{made-up junk") in collect_tuples(
        spark.read.parquet(str(tmp_path / "bridged"))
    )
    assert_same_rows(
        Lake(spark, str(tmp_path / "lake")).bronze().table.read().select("co2_ppm"),
        [(400.5,), (None,)],
    )


def test_quarantined_messages_are_released_once(run):
    run("quarantine --log ~/log --output ~/checked --once")
    assert [run("repair --output ~/checked") for _ in range(2)] == [
        "Released: 1\n",
        "Released: 0\n",
    ]


def test_routes_messages_and_monitors_readings_for_outages(spark, tmp_path, run):
    routes_df = make_df(
        spark, schemas.TOPIC_ROUTES, [{"topic": "sensor-data", "domain": "general"}]
    )
    routes_df.write.parquet(str(tmp_path / "routes"))
    run("route --log ~/log --routes ~/routes --output ~/domains --once")
    assert spark.read.parquet(str(tmp_path / "domains/general/table")).count() == 4

    make_fleet_df(spark, sent(0), sent(301)).write.parquet(str(tmp_path / "readings"))
    run("watch outages --readings ~/readings --output ~/outages --progress --once")
    assert_same_rows(
        outages_table(spark, str(tmp_path / "outages/table")).read(),
        [("a", naive_time_at(0), naive_time_at(301))],
    )
    assert (
        open_progress_table(spark, str(tmp_path / "outages/progress")).read().count()
        == 1
    )


def test_other_topics_are_joined_merged_and_compared_with_gold(spark, tmp_path, run):
    upload = b"[" + make_payload(sensor_id="s") + b"]"
    payloads = {
        "air": make_payload(co2_ppm=5000),
        "noise": make_payload(noise_db=60),
        "uploads": upload,
    }
    messages_df = messages(
        spark,
        *(
            make_message(value, 0, topic=topic, msg_key=b"s")
            for topic, value in payloads.items()
        ),
    )
    messages_df.write.mode("append").parquet(str(tmp_path / "log"))

    run("combine --log ~/log --topics air,noise --output ~/pairs --once")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pairs/table")).select("co2_ppm", "noise_db"),
        [(5000.0, 60.0)],
    )
    run("merge-uploads --log ~/log --topics uploads --output ~/uploads --once")
    assert (
        open_uploads_table(spark, str(tmp_path / "uploads/table")).read().count() == 1
    )
    run("run --log ~/log --root ~/lake --once")
    run("alert --log ~/log --topics air,noise --root ~/lake --output ~/alerts --once")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "alerts/table")).select("co2_ppm", "reason"),
        [(5000.0, "co2")],
    )


def test_incremental_loads_and_device_feed_write_separate_gold_tables(
    spark, tmp_path, run, tiny_data
):
    for load_id in ("monday", "monday", "tuesday"):
        run(f"merge-gold {load_id} --log ~/log --output ~/dated")
    assert_same_rows(
        IncrementalGold(spark, str(tmp_path / "dated"))
        .read()
        .select("record_count", "load_count"),
        [(4, 2)],
    )
    run(
        f"device-feed --messages {tiny_data}/device_messages.parquet --output ~/devices"
    )
    assert_matches_sql(
        DeviceFeed(spark, str(tmp_path / "devices")).gold.read(),
        tiny_data,
        DEVICE_MESSAGES_TO_GOLD_SQL,
    )


def test_query_command_applies_parameter_overrides(run, tiny_data):
    output = run(
        f"query records_by_zone --data {tiny_data} --set zones=industrial,unknown"
    )
    assert (
        "industrial" in output and "unknown" in output and "residential" not in output
    )
    assert "residential" not in run(
        f"query silver_in_gold_zones --data {tiny_data} --set gold_date=1999-01-01"
    )


@pytest.mark.parametrize(
    "line",
    [
        "enrich --once",
        "dashboard --gold ~/misspelt --silver ~/log",
        "query stream_late_drops --data ~ --set span=soon",
        "query gold_kpis --data ~ --set zones=park",
        "query map_sample --data ~ --set size=many",
        "enrich --root ~/lake --rules ~/none.json",
        "ingest --log ~/log --bronze ~/bronze --once",
        "alert --log ~/log --gold ~/misspelt --output ~/alerts --once",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
