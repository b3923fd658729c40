"""Lifecycle helpers for streaming queries, and exactly-once table writers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.cluster import is_single_machine, session_settings, get_state_partitions
from sensorlake.sources.messages import MessageSink
from sensorlake.sources.tables import Table
from sensorlake.sources.versioned import UpsertTable, VersionedTable

CONTINUOUSLY = "0 seconds"
OutputTables = Sequence[VersionedTable | UpsertTable]

# How long a table version is retained for readers after a running stream has replaced it.
_KEEP_VERSION_SECONDS = 600
# Enough for aggregates by zone and hour or window: each input task sends only one row per group to the state store.
_SMALL_STATE_PARTITIONS = 4

_STREAMING = "org.apache.spark.sql.execution.streaming"
_LOG_STATE_CHANGES = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# On a cluster, state can outgrow the executor heaps. On a single machine Spark's default store is three times as fast.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    _LOG_STATE_CHANGES: "true",
}
# On a local disk, Spark's default checkpoint file manager spawns shell commands for every checkpoint file.
_LOCAL_DISK_COMMITS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"30 seconds"``, the query runs until stopped. Without one, it processes all
    available input and then terminates.

    ``count_state`` includes the state row count in progress reports. With RocksDB this costs an extra lookup
    on every put or delete, so disable it if the metric is unused.
    """

    checkpoint: str
    interval: str | None = None
    count_state: bool = True


def start_append_stream(
    table: Table, df: DataFrame, run: Run, large_state: bool = False
) -> StreamingQuery:
    """Append a stream to a table. Set ``large_state`` if the query's state grows with input volume."""
    # Delta needs mergeSchema because a restarted query may add columns.
    writer = (
        df.writeStream.outputMode("append")
        .format(table.format)
        .options(path=table.path, mergeSchema=True)
    )
    return _start_query(
        table.spark,
        writer,
        run,
        _get_state_store_settings(table.spark, run, large_state),
    )


def start_overwrite_stream(
    table: Table | VersionedTable,
    agg_df: DataFrame,
    run: Run,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Overwrite a table with the full streaming aggregate after each micro-batch. A plain ``Table`` must be Delta.

    For a versioned table, ``complete`` optionally transforms the aggregate before it is written.
    """
    writer = agg_df.writeStream.outputMode("complete")
    if isinstance(table, Table):
        writer = writer.format(table.format).option("path", table.path)
    else:
        writer = writer.foreachBatch(
            _make_batch_handler(
                lambda df, load_id: table.replace(complete(df), load_id), [table]
            )
        )
    return _start_query(
        table.spark,
        writer,
        run,
        _get_state_store_settings(table.spark, run, large_state=False),
    )


def start_upsert_stream(
    table: UpsertTable, updates_df: DataFrame, run: Run
) -> StreamingQuery:
    """Upsert each micro-batch. The target table holds the job's state."""
    return start_foreach_batch(updates_df, table.upsert, [table], run)


def start_publish_stream(
    sink: MessageSink, messages: DataFrame, run: Run
) -> StreamingQuery:
    """Publish a stream of messages."""
    return _start_query(messages.sparkSession, sink.stream_writer(messages), run, {})


def start_foreach_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    tables: OutputTables,
    run: Run,
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, load_id)`` per micro-batch. A batch replayed after a crash has the same load ID."""
    return _start_query(
        df.sparkSession,
        df.writeStream.foreachBatch(_make_batch_handler(batch_fn, tables)),
        run,
        {},
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        active = list(queries)
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _make_batch_handler(
    batch_fn: Callable[[DataFrame, str], None], tables: OutputTables
) -> Callable[[DataFrame, int], None]:
    for table in tables:
        table.begin()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts and changes after a reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(batch_df, f"{query_id}.{batch_id}")
        for table in tables:
            table.expire(_KEEP_VERSION_SECONDS)

    return handle_batch


def _get_state_store_settings(
    spark: SparkSession, run: Run, large_state: bool
) -> dict[str, object]:
    """Return the shuffle partition count and state store settings for the expected state size.

    Stateful shuffles are never coalesced, and each partition commits its own files in every micro-batch.
    """
    if not large_state:
        return {"spark.sql.shuffle.partitions": _SMALL_STATE_PARTITIONS}
    store_settings = (
        {}
        if is_single_machine(spark)
        else _filter_unset_defaults(spark, _get_rocksdb_settings(run))
    )
    return {
        "spark.sql.shuffle.partitions": get_state_partitions(spark),
        **store_settings,
    }


def _get_rocksdb_settings(run: Run) -> dict[str, str]:
    """Return the RocksDB settings. ``availableNow`` runs checkpoint state snapshots instead of a changelog.

    Spark only compacts the changelog into a snapshot periodically, in the background of a running query. After short
    runs, each restart would replay the puts and deletes of all earlier runs, even for keys evicted long ago.
    """
    flags = {
        _LOG_STATE_CHANGES: run.interval is not None,
        _COUNT_STATE_ROWS: run.count_state,
    }
    return STATE_ON_DISK | {
        name: str(enabled).lower() for name, enabled in flags.items()
    }


def _filter_unset_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: Run, settings: dict[str, object]
) -> StreamingQuery:
    """Start a query with config overrides. The query copies them, so the session config is restored immediately."""
    if is_single_machine(spark) and urlparse(run.checkpoint).scheme in ("", "file"):
        settings = settings | _filter_unset_defaults(spark, _LOCAL_DISK_COMMITS)
    trigger = (
        {"availableNow": True}
        if run.interval is None
        else {"processingTime": run.interval}
    )
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", run.checkpoint)
            .trigger(**trigger)
            .start()
        )
