"""Tests for table overwrites, upserts and compaction, including recovery from interrupted writes."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorlake import schemas
from sensorlake.jobs.layers import IncrementalGold
from sensorlake.operators.gold import summarise
from sensorlake.plans import layers
from sensorlake.plans.inputs import load_silver
from sensorlake.sources import files
from sensorlake.sources.lake import Lake
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import UpsertTable, VersionedTable
from sensorlake.streaming.runner import Run, await_queries
from sensorlake.streaming.stages import start_enrichment, start_summary
from tests.compare import assert_same_rows, records, collect_tuples
from tests.crashes import crash_while_writing
from tests.samples import bronze, messages, make_payload


@pytest.fixture
def numbers(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "some numbers"), "id bigint")


def test_readers_see_previous_snapshot_until_replace_commits(spark, numbers):
    numbers.replace(spark.range(1))
    snapshot_df = numbers.read()
    with crash_while_writing("numbers"):
        numbers.replace(spark.range(5, 7))
    assert_same_rows(numbers.read(), [(0,)])
    numbers.replace(spark.range(8, 9))
    assert_same_rows(numbers.read(), [(8,)])
    assert_same_rows(snapshot_df, [(0,)])


def test_read_returns_latest_of_many_versions(spark, numbers):
    for i in range(12):
        numbers.replace(spark.range(i, i + 1, numPartitions=1))
    assert_same_rows(numbers.read(), [(11,)])


def test_append_is_idempotent_per_load_name(spark, numbers):
    for load_name in ("monday", "tuesday", "monday"):
        numbers.append(spark.range(1), load_name)
    assert numbers.read().count() == 2
    with pytest.raises(ValueError, match="load name"):
        numbers.append(spark.range(1), "../elsewhere")


def test_expire_removes_only_unused_versions_from_same_writer(spark, numbers):
    VersionedTable(spark, numbers.path, numbers.schema).replace(
        spark.range(1), "earlier-run"
    )
    for load_name in ("old", "new"):
        numbers.replace(spark.range(2), load_name)
    numbers.expire(unused_seconds=3600)
    assert len(numbers.versions()) == 3
    numbers.expire(unused_seconds=0)
    assert [version.load for version in numbers.versions()] == ["earlier-run", "new"]


def test_reading_uninitialised_table_raises_instead_of_returning_empty(numbers):
    with pytest.raises(FileNotFoundError, match="no table"):
        numbers.read()
    numbers.begin()
    assert numbers.read().isEmpty()


def test_read_skips_superseded_versions(spark, numbers, monkeypatch):
    for row_count in range(4):
        numbers.replace(spark.range(row_count, numPartitions=1), f"load-{row_count}")
    calls = []
    original_is_finished = files.is_finished
    monkeypatch.setattr(
        files,
        "is_finished",
        lambda *args: calls.append(args) or original_is_finished(*args),
    )
    assert (
        numbers.read().count() == 3
        and numbers.has_load("load-1")
        and not numbers.has_load("load-9")
    )
    assert len(calls) == 2


def test_upserts_write_only_deltas_and_recover_from_crash_during_merge(spark, tmp_path):
    def sum_sends_by_id(df):
        return df.groupBy("id").agg(F.sum("sends").alias("sends"))

    def upsert(load_name, row_count):
        table = UpsertTable(
            spark,
            str(tmp_path),
            "id bigint, sends bigint",
            sum_sends_by_id,
            col("id") % 4,
            merge_after=3,
        )
        table.upsert(spark.range(row_count).withColumn("sends", lit(1)), load_name)
        return table

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    upsert("first", 5000)
    upsert("second", 40)
    assert count_rows_on_disk() == 5040
    for crash_point in ("up-to-3", "_full_"):
        with crash_while_writing(crash_point):
            upsert("third", 2)
    upsert("third", 2)
    row_count_before = count_rows_on_disk()
    table = upsert("fourth", 1)
    assert count_rows_on_disk() == row_count_before + 1
    assert_same_rows(
        table.read().groupBy("sends").count(), [(4, 1), (3, 1), (2, 38), (1, 4960)]
    )


def test_late_loads_update_earlier_dates_exactly_once(spark, tmp_path):
    gold = IncrementalGold(spark, str(tmp_path / "dated"))
    gold.merge(messages(spark, make_payload(), make_payload(timestamp=None)), "first")
    late_df = messages(
        spark,
        make_payload(co2_ppm=401),
        make_payload(timestamp=None),
        make_payload(timestamp="2025-05-01"),
    )
    with crash_while_writing("dated"):
        gold.merge(late_df, "second")
    for _ in range(2):
        gold.merge(late_df, "second")
    assert_same_rows(
        gold.read().drop("zone", "avg_noise"),
        [
            (date(2025, 4, 3), 8, 400.0, 2, 2),
            (None, None, 399.0, 2, 2),
            (date(2025, 5, 1), 0, 399.0, 1, 1),
        ],
    )


def test_compaction_preserves_rows_without_affecting_streaming_readers_or_writers(
    spark, tmp_path
):
    source = Table(spark, str(tmp_path / "bronze"), schemas.BRONZE)
    lake = Lake(spark, str(tmp_path / "the lake"))
    silver, gold = lake.silver(), lake.gold()

    def append_and_process(*co2_levels):
        source.append(
            bronze(
                spark, *({"co2_ppm": level} for level in co2_levels)
            ).repartitionByRange(3, "co2_ppm")
        )
        await_queries(
            start_enrichment(
                source, silver.table, Run(silver.checkpoint), files_per_batch=1
            )
        )
        await_queries(start_summary(silver.table, gold.table, Run(gold.checkpoint)))

    append_and_process(100.0, 200.0, 300.0)
    small_files = sorted(collect_tuples(silver.table.data_files()))
    assert silver.table.compact(target_bytes=10) is None
    with crash_while_writing("_history"):
        silver.table.compact()
    assert (
        sorted(collect_tuples(silver.table.data_files())) == small_files
        and len(small_files) == 3
    )

    silver.table.compact()
    assert silver.table.data_files().count() == 1
    append_and_process(400.0)
    replay_table = VersionedTable(spark, str(tmp_path / "replayed"), schemas.GOLD)
    replay_query = start_summary(
        silver.table, replay_table, Run(str(tmp_path / "replay"))
    )
    await_queries(replay_query)
    assert [
        source["numInputRows"] for source in replay_query.lastProgress["sources"]
    ] == [1, 3]
    assert_same_rows(replay_table.read(), gold.table.read())

    compacted_df = spark.read.parquet(silver.table.compact())
    assert len(compacted_df.inputFiles()) == silver.table.data_files().count() == 1
    assert_same_rows(compacted_df, silver.table.read())
    assert_same_rows(
        silver.table.read().select("co2_ppm"), [(100.0,), (200.0,), (300.0,), (400.0,)]
    )
    assert_same_rows(gold.table.read().select("avg_co2", "record_count"), [(250.0, 4)])


def test_silver_compaction_preserves_readings_and_reduces_file_count(spark, tiny_data):
    report_df = layers.silver_compaction(spark, tiny_data)
    assert_same_rows(
        report_df.drop("files_before", "files_after"),
        summarise(load_silver(spark, tiny_data), "zone"),
    )
    assert all(
        row["files_before"] >= 8 and row["files_after"] == 1
        for row in records(report_df)
    )


def test_streaming_sink_table_rejects_batch_appends_invisible_to_readers(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "bronze"), schemas.BRONZE)
    table.create()
    with pytest.raises(ValueError, match="filled by a stream"):
        table.append(bronze(spark, {}))


def test_rejects_partition_overwrite_if_unpartitioned_and_append_if_partitioned(
    spark, numbers
):
    with pytest.raises(ValueError, match="no partitions"):
        numbers.replace_partitions(spark.range(1), ["0"])
    with pytest.raises(ValueError, match="partitioned"):
        VersionedTable(spark, numbers.path, numbers.schema, partition=col("id")).append(
            spark.range(1)
        )
