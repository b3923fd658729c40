"""Tests for stateful streaming jobs, restarted from their checkpoints between input batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from sensorlake import schemas
from sensorlake.cli.commands import FLEET_JOBS
from sensorlake.functions.times import MINUTE
from sensorlake.sources.captures import load
from sensorlake.sources.messages import LogSource
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import UpsertTable, VersionedTable
from sensorlake.streaming import alerts, copies, domains, monitor, runner, upserts
from sensorlake.streaming.runner import Run, await_queries
from tests.compare import assert_same_rows, records, collect_tuples
from tests.crashes import simulate_crash_before_commit, crash_while_writing
from tests.samples import (
    NAN,
    naive_time_at,
    make_fleet_df,
    make_message,
    messages,
    make_payload,
    sent,
)

MICROSECOND = 1e-6


class Feed:
    """Test harness holding a file source of fleet readings and the checkpoint of the job that consumes it."""

    def __init__(self, spark, folder):
        self.readings = Table(spark, str(folder / "readings"), schemas.FLEET_READINGS)
        self.run = Run(str(folder / "checkpoint"))
        self.output = str(folder / "output")
        self._sent = 0

    def deliver(self, start_query, table, *readings):
        """Append readings, run the job until it has caught up, and return the finished query."""
        self.readings.append(
            make_fleet_df(table.spark, *readings, first_seq=self._sent).coalesce(1)
        )
        self._sent += len(readings)
        query = start_query(self.readings.stream(), table, self.run)
        await_queries(query)
        return query


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


@pytest.fixture
def as_if_on_a_cluster(monkeypatch):
    """Force streaming queries to use the state store they would use on a cluster."""
    monkeypatch.setattr(runner, "is_single_machine", lambda spark: False)


def state_rows(query):
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def get_state_operator_metrics(*queries):
    return [
        operator
        for query in queries
        for progress in query.recentProgress
        for operator in progress["stateOperators"]
    ]


def test_each_domain_closes_windows_using_its_own_watermark(spark, tmp_path):
    def make_timed_message(topic, event_seconds, arrival_seconds, **fields):
        return make_message(
            make_payload(timestamp=str(naive_time_at(event_seconds)), **fields),
            0,
            topic=topic,
            broker_time=naive_time_at(arrival_seconds),
        )

    within_tolerance = make_timed_message(
        "a", 0, 0, co2_ppm=100, noise_db=10
    ), make_timed_message("a", 3599, 6898, co2_ppm=10000, noise_db=None)
    outside_tolerance = make_timed_message("a", 3599, 6899), make_timed_message(
        "b", 7200, 6900
    )
    message_log = Table(spark, str(tmp_path / "log"), schemas.MESSAGES)
    message_log.append(
        messages(
            spark,
            *within_tolerance,
            *outside_tolerance,
            make_timed_message("a", 7200, 7200),
            make_timed_message("b", 0, 0),
            make_timed_message("b", 7199, 7199),
        )
    )
    routes = domains.Routes({"air": ["a"], "noise": ["b"]})
    tables = domains.DomainTables(
        spark, str(tmp_path / "domains"), domains.DOMAIN_WINDOWS_SCHEMA
    )
    await_queries(
        *(
            domains.start_domain_windows(
                LogSource(message_log.path), routes, domain, tables
            )
            for domain in routes.topics
        )
    )
    assert_same_rows(
        tables.read(list(routes.topics)), [("air", naive_time_at(0), 2, 100.0, None)]
    )


def test_out_of_order_upload_does_not_overwrite_newer_record(spark, tmp_path, feed):
    message_log = Table(spark, str(tmp_path / "log"), schemas.MESSAGES)
    table = upserts.open_uploads_table(spark, feed.output)
    for arrival_seconds, offset, temperature in [
        (60, 5, None),
        (0, 9, 1.0),
        (60, 4, 2.0),
    ]:
        upload = b"[" + make_payload(sensor_id="s", temperature=temperature) + b"]"
        message_log.append(
            messages(
                spark,
                make_message(
                    upload, offset, broker_time=naive_time_at(arrival_seconds)
                ),
            )
        )
        await_queries(upserts.start_upload_merge(message_log.stream(), table, feed.run))
    assert_same_rows(
        table.read().select("temperature_c", "msg_offset", "times_sent"), [(None, 5, 3)]
    )


@pytest.mark.parametrize("job", ["latest-state", "frozen-alerts", "outages"])
def test_small_micro_batch_writes_rows_for_updated_sensors_only(
    spark, tmp_path, feed, job
):
    def count_rows_written():
        paths = [
            *tmp_path.glob("output/**/*.parquet"),
            *tmp_path.glob("checkpoint/**/*.parquet"),
        ]
        return sum(pq.read_metadata(path).num_rows for path in paths)

    open_table, start_query = FLEET_JOBS[job]
    feed.deliver(
        start_query,
        open_table(spark, feed.output),
        *(sent(0, sensor_id=f"s{i}") for i in range(2000)),
    )
    initial_row_count = count_rows_written()
    feed.deliver(
        start_query,
        open_table(spark, feed.output),
        *(sent(10, sensor_id=f"s{i}") for i in range(40)),
    )
    assert (initial_row_count, count_rows_written()) == (2000, 2040)


def test_duplicates_are_removed_before_shuffle(spark):
    unique_readings = sent(MICROSECOND), sent(
        0, sensor_id="", humidity=NAN, location=None
    )
    readings_df = make_fleet_df(spark, *[sent(0)] * 500, *unique_readings).coalesce(1)
    assert_same_rows(
        copies.deduplicate_arrow_batches(readings_df),
        readings_df.filter("seq in (0, 500, 501)"),
    )


def test_out_of_order_reading_does_not_overwrite_latest_state(spark, feed):
    table = upserts.sensor_states_table(spark, feed.output)
    feed.deliver(
        upserts.start_state_merge, table, sent(50, 60, fw="resent"), sent(10**6, 0)
    )
    simulate_crash_before_commit(feed.run.checkpoint)
    feed.deliver(upserts.start_state_merge, table, sent(10, 70), sent(50, 55, fw=None))
    assert_same_rows(table.read().select("seq", "fw", "message_count"), [(3, None, 3)])


def test_frozen_run_persists_across_restarts_and_alerts_once_after_crash(spark, feed):
    table = VersionedTable(spark, feed.output, alerts.FROZEN_ALERTS_SCHEMA)
    feed.deliver(
        alerts.start_frozen_alerts,
        table,
        sent(0, co2_ppm=1),
        *map(sent, range(1, 6)),
        sent(6, humidity=NAN),
    )
    assert table.read().isEmpty()
    with crash_while_writing("last_readings"):
        feed.deliver(alerts.start_frozen_alerts, table, sent(5, 9000))
    feed.deliver(alerts.start_frozen_alerts, table, *map(sent, range(9001, 9009)))
    assert_same_rows(
        table.read(), [(7, "a", naive_time_at(1), naive_time_at(9000), 500, 55.0)]
    )


def test_state_table_is_read_once_per_micro_batch(
    spark, feed, at_any_size, monkeypatch
):
    table = VersionedTable(spark, feed.output, alerts.FROZEN_ALERTS_SCHEMA)
    feed.deliver(alerts.start_frozen_alerts, table, *map(sent, range(3)))
    original_read = UpsertTable.read
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        UpsertTable,
        "read",
        lambda state_table: original_read(state_table).filter(count_rows_udf()),
    )
    feed.deliver(alerts.start_frozen_alerts, table, *map(sent, range(3, 30)))
    assert rows_read.value == 3
    assert_same_rows(
        table.read(), [(5, "a", naive_time_at(0), naive_time_at(5), 500, 55.0)]
    )


def test_frozen_run_counts_duplicates_and_persists_across_invalid_batch(spark, feed):
    table = VersionedTable(spark, feed.output, alerts.FROZEN_ALERTS_SCHEMA)
    feed.deliver(
        alerts.start_frozen_alerts, table, sent(0), sent(1, seq=1), sent(1, seq=1)
    )
    invalid_readings = [sent(2, sensor_id=None)] * 6 + [
        sent(None, 3),
        sent(4, co2_ppm=None),
    ]
    feed.deliver(alerts.start_frozen_alerts, table, *invalid_readings)
    feed.deliver(alerts.start_frozen_alerts, table, *map(sent, range(5, 9)))
    assert_same_rows(
        table.read(), [(13, "a", naive_time_at(0), naive_time_at(7), 500, 55.0)]
    )


def test_outage_opens_when_other_sensors_advance_time_and_closes_on_next_message(
    spark, feed
):
    table = alerts.outages_table(spark, feed.output)
    feed.deliver(
        alerts.start_outage_tracking,
        table,
        sent(0),
        sent(300, sensor_id="b"),
        sent(999, sensor_id=None),
    )
    assert table.read().isEmpty()
    with crash_while_writing("last_signs"):
        feed.deliver(
            alerts.start_outage_tracking, table, sent(300 + MICROSECOND, sensor_id="b")
        )
    assert_same_rows(table.read(), [("a", naive_time_at(0), None)])
    feed.deliver(alerts.start_outage_tracking, table, sent(None, 400))
    assert_same_rows(table.read(), [("a", naive_time_at(0), naive_time_at(400))])


def test_monitor_counts_input_backlog_and_late_rows(spark, tmp_path, feed):
    table = Table(spark, feed.output, schemas.FLEET_READINGS)
    progress_table = monitor.open_progress_table(spark, str(tmp_path / "progress"))
    for readings in (
        [sent(1000), sent(10**7, 1000)],
        [sent(399, 1001), sent(401, 1001)],
    ):
        query = feed.deliver(monitor.start_watched_deduplication, table, *readings)
        monitor.ProgressLog(progress_table).record(query, rows_sent=4)
    non_empty_batches_df = (
        progress_table.read().filter("input_rows > 0").orderBy("batch_id")
    )
    counts_df = non_empty_batches_df.select(
        "input_rows", "backlog_rows", "late_rows_dropped", "state_rows"
    )
    assert collect_tuples(counts_df) == [(2, 2, 0, 2), (2, 0, 1, 4)]
    assert records(non_empty_batches_df)[1]["watermark"] == naive_time_at(400)


def test_kafka_lag_is_difference_between_latest_and_end_offsets():
    source = {
        "description": "KafkaV2[...]",
        "endOffset": {"t": {"0": 5}},
        "latestOffset": {"t": {"0": 9, "1": 2}},
    }
    assert monitor.get_offset_lag({"sources": [source]}) == 6
    assert (
        monitor.get_offset_lag({"sources": [{"description": "FileStreamSource[...]"}]})
        is None
    )


def test_pausing_one_domain_does_not_block_others(spark, tmp_path):
    message_log = Table(spark, str(tmp_path / "log"), schemas.MESSAGES)
    routes = domains.Routes({"air": ["a"], "../Air ": ["b,c "]})
    tables = domains.DomainTables(spark, str(tmp_path / "domains"), schemas.MESSAGES)

    def append_and_route(*active_domains):
        message_log.append(
            messages(
                spark,
                *(make_message(None, 0, topic=topic) for topic in ("a", "b,c ", "A")),
            )
        )
        await_queries(
            *(
                domains.start_routing(
                    LogSource(message_log.path), routes, domain, tables
                )
                for domain in active_domains
            )
        )
        return sorted(
            collect_tuples(
                tables.read(routes.destinations).groupBy("domain", "topic").count()
            )
        )

    append_and_route(*routes.destinations)
    assert append_and_route("unrouted", "../Air ") == [
        ("../Air ", "b,c ", 2),
        ("air", "a", 1),
        ("unrouted", "A", 2),
    ]
    assert [count for *_, count in append_and_route(*routes.destinations)] == [3, 3, 3]
    assert len(list(Path(tables.root).iterdir())) == 3
