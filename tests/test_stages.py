"""Tests for the three-stage streaming pipeline: restarts, crashes, rate limits, starting offsets and resets. All messages are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from sensorlake import schemas
from sensorlake.cluster import BATCH_BYTES_PER_TASK, session_settings
from sensorlake.operators.encode import encode_flat, encode_nested
from sensorlake.plans import layers
from sensorlake.sources.lake import LAYERS, Lake
from sensorlake.sources.messages import (
    KafkaSink,
    KafkaSource,
    LogSource,
    from_kafka_records,
)
from sensorlake.sources.tables import Table
from sensorlake.streaming.runner import Run, await_queries
from sensorlake.streaming.stages import (
    StreamingPipeline,
    start_enrichment,
    start_ingest,
)
from tests.compare import assert_matches_sql, assert_same_rows, records, collect_tuples
from tests.crashes import simulate_crash_before_commit
from tests.samples import (
    naive_time_at,
    bronze,
    make_fleet_df,
    make_df,
    aware_time_at,
    make_message,
    messages,
    make_payload,
    sent,
)


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, str(tmp_path / "log"), schemas.MESSAGES)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def append_messages(log, *values):
    log.append(messages(log.spark, *values).coalesce(1))


def get_layer_row_counts(lake):
    return [lake.layer(name).table.read().count() for name in LAYERS]


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_aggregates_survive_restarts_and_include_very_late_data(
    spark, tmp_path, log, table_format
):
    lake = Lake(spark, str(tmp_path / "lake"), table_format)
    append_messages(log, make_payload(), b"{made-up junk")
    StreamingPipeline(LogSource(log.path), lake).catch_up()
    append_messages(
        log,
        make_payload(timestamp="1999-01-01 08:00:00", co2_ppm=401),
        make_message(make_payload(), 7, topic="Sensor-Data"),
    )
    StreamingPipeline(LogSource(log.path), lake).catch_up()
    assert get_layer_row_counts(lake) == [3, 2, 1]
    assert_same_rows(lake.gold().table.read(), [("residential", 8, 400.0, 49.0, 2)])


def test_micro_batch_replay_after_crash_is_idempotent(log, lake):
    append_messages(log, make_payload(), make_payload())
    StreamingPipeline(LogSource(log.path), lake).catch_up()
    for name in LAYERS:
        simulate_crash_before_commit(lake.layer(name).checkpoint)
    append_messages(log, make_payload())
    StreamingPipeline(LogSource(log.path), lake).catch_up()
    assert get_layer_row_counts(lake) == [3, 3, 1]
    assert_same_rows(lake.gold().table.read().select("record_count"), [(3,)])


def test_running_queries_process_appends_and_stop_on_context_exit(log, lake):
    append_messages(log)
    with StreamingPipeline(LogSource(log.path), lake).running() as queries:
        assert get_layer_row_counts(lake) == [0, 0, 0]
        append_messages(log, make_payload())
        for query in queries:
            query.processAllAvailable()
        assert get_layer_row_counts(lake) == [1, 1, 1]
    assert not any(query.isActive for query in queries)


def test_reader_started_before_writer_ignores_uncommitted_files(spark, log, lake):
    lake.create()
    enrichment_query = start_enrichment(
        lake.bronze().table,
        lake.silver().table,
        Run(lake.silver().checkpoint, "0 seconds"),
    )
    try:
        enrichment_query.processAllAvailable()
        bronze(spark, {"co2_ppm": 666.0}).write.mode("append").parquet(
            lake.bronze().table.path
        )
        append_messages(log, make_payload())
        await_queries(
            start_ingest(
                LogSource(log.path), lake.bronze().table, Run(lake.bronze().checkpoint)
            )
        )
        enrichment_query.processAllAvailable()
    finally:
        enrichment_query.stop()
    assert_same_rows(lake.silver().table.read().select("co2_ppm"), [(399.0,)])


def test_reset_replays_bronze_into_downstream_layers_without_deleting_data(log, lake):
    append_messages(log, make_payload())
    StreamingPipeline(LogSource(log.path), lake).catch_up()
    old_bronze = lake.bronze()
    old_silver = lake.silver()
    assert lake.reset("silver") == ("silver", "gold")
    assert get_layer_row_counts(lake) == [1, 0, 0]
    StreamingPipeline(LogSource(log.path), lake).catch_up()
    assert_same_rows(lake.gold().table.read().select("record_count"), [(1,)])
    assert lake.bronze() == old_bronze and old_silver.table.read().count() == 1


@pytest.mark.parametrize(("limit", "lengths"), [(4, [7, 2, 1]), (1, [2, 1])])
def test_micro_batches_respect_message_limit_regardless_of_file_size(
    spark, log, lake, limit, lengths
):
    table, checkpoint = lake.bronze()
    for run_count in (1, 2):
        for message_count in lengths:
            append_messages(log, *[make_payload()] * message_count)
        query = start_ingest(
            LogSource(log.path, messages_per_batch=limit), table, Run(checkpoint)
        )
        await_queries(query)
        assert (
            max(progress["numInputRows"] for progress in query.recentProgress) <= limit
        )
        assert table.read().count() == run_count * sum(lengths)
    copied_row_count = spark.read.parquet(
        f"{checkpoint}/segments/ready", recursiveFileLookup=True
    ).count()
    assert copied_row_count == 2 * sum(
        message_count for message_count in lengths if message_count > limit // 2
    )


def test_lowering_message_limit_does_not_reprocess_files(log, lake):
    table, checkpoint = lake.bronze()
    append_messages(log, *[make_payload()] * 5)
    for limit in (None, 2):
        await_queries(
            start_ingest(
                LogSource(log.path, messages_per_batch=limit), table, Run(checkpoint)
            )
        )
    assert table.read().count() == 5


def test_backlog_is_split_into_micro_batches_without_message_limit(spark, log, lake):
    for _ in range(3):
        append_messages(log, make_payload())
    with session_settings(spark, {BATCH_BYTES_PER_TASK: 1}):
        StreamingPipeline(LogSource(log.path, messages_per_batch=None), lake).catch_up()
    assert [
        len(list(Path(lake.layer(name).checkpoint).glob("commits/[0-9]")))
        for name in LAYERS
    ] == [3, 3, 3]
    assert get_layer_row_counts(lake) == [3, 3, 1]


def test_bronze_output_is_independent_of_message_limit(spark, tiny_data):
    bronze_df = layers.messages_to_bronze(spark, tiny_data, messages_per_batch=100)
    assert_matches_sql(bronze_df, tiny_data, layers.MESSAGES_TO_BRONZE_SQL)


@pytest.mark.parametrize(
    ("starting", "first_offsets"),
    [
        ("earliest", [5, 6, 8]),
        ("latest", []),
        (aware_time_at(10), [6, 8]),
        ('{"sensor-data": {"0": 7}}', [8]),
    ],
)
def test_starting_offsets_apply_only_to_first_run(
    spark, tmp_path, log, starting, first_offsets
):
    traced_table = Table(spark, str(tmp_path / "bronze"), schemas.TRACED_BRONZE)
    run = Run(str(tmp_path / "checkpoint"))
    append_messages(
        log,
        *(
            make_message(None, offset, broker_time=naive_time_at(second))
            for offset, second in [(5, 9), (6, 10), (8, 3)]
        ),
    )
    await_queries(
        start_ingest(
            LogSource(log.path, starting=starting),
            traced_table,
            run,
            schemas.SOURCE_COLUMNS,
        )
    )
    append_messages(log, make_message(None, 9), make_message(None, 0, partition_id=1))
    await_queries(
        start_ingest(
            LogSource(log.path, starting="latest"),
            traced_table,
            run,
            schemas.SOURCE_COLUMNS,
        )
    )
    assert sorted(row["msg_offset"] for row in records(traced_table.read())) == [
        0,
        *first_offsets,
        9,
    ]


def test_ingest_continues_when_unread_messages_have_expired(spark, tmp_path, log):
    run = Run(str(tmp_path / "checkpoint"))
    append_messages(log, make_payload())
    await_queries(
        start_ingest(
            LogSource(log.path),
            Table(spark, str(tmp_path / "lost"), schemas.BRONZE),
            run,
        )
    )
    simulate_crash_before_commit(run.checkpoint)
    for segment in Path(log.path).glob("part-*"):
        segment.unlink()
    append_messages(log, make_payload(co2_ppm=500))

    table = Table(spark, str(tmp_path / "bronze"), schemas.BRONZE)
    await_queries(start_ingest(LogSource(log.path), table, run))
    assert_same_rows(table.read().select("co2_ppm"), [(500.0,)])


def test_kafka_options_match_subscription_config():
    options = KafkaSource().options()
    defaults = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "200000",
        "failOnDataLoss": "false",
    }
    assert options == options | defaults and "kafka.group.id" not in options

    options = KafkaSource(
        "broker:1",
        "group",
        topics="a, b",
        starting=aware_time_at(0),
        messages_per_batch=None,
    ).options()
    overrides = {
        "kafka.bootstrap.servers": "broker:1",
        "kafka.group.id": "group",
        "subscribe": "a,b",
    }
    assert options == options | overrides | {"startingTimestamp": "1743667200000"}
    assert not {"startingOffsets", "maxOffsetsPerTrigger"} & set(options)


def test_kafka_sink_uses_single_valid_topic_and_stores_device_topic_in_key(spark):
    sink = KafkaSink("devices")
    message_dfs = encode_nested(make_fleet_df(spark, sent(0))), encode_flat(
        bronze(spark, {}), "devices"
    )
    message_dfs += (messages(spark, make_message(b"{}", 0, msg_key=b"own")),)
    topics_and_keys = [
        collect_tuples(sink.records(df).select("topic", "key")) for df in message_dfs
    ]
    assert topics_and_keys == [
        [("devices", key)] for key in (b"town/sensors/air/a", None, b"own")
    ]
    with pytest.raises(ValueError, match="allows no topic"):
        KafkaSink("town/sensors/air")


def test_kafka_records_are_mapped_to_message_log_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert (
        from_kafka_records(make_df(spark, kafka_schema, [])).dtypes
        == messages(spark).dtypes
    )


@pytest.mark.parametrize(
    "faulty",
    [
        {"starting": datetime(2025, 1, 1)},
        {"starting": "soon"},
        {"starting": "[1]"},
        {"messages_per_batch": 0},
    ],
)
def test_invalid_subscriptions_are_rejected(faulty):
    with pytest.raises(ValueError):
        KafkaSource(**faulty)
