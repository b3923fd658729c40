"""Cluster utilities: Spark session setup, shared scratch storage and parallelism settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Library-specific session config keys and their defaults.
BROADCAST_ROWS = "spark.sensorlake.broadcastRows"
HOT_KEY_ROWS = "spark.sensorlake.hotKeyRows"
BATCH_BYTES_PER_TASK = "spark.sensorlake.batchBytesPerTask"
_DEFAULTS = {
    BROADCAST_ROWS: 1_000_000,
    HOT_KEY_ROWS: 50_000,
    BATCH_BYTES_PER_TASK: 512 * 1024 * 1024,
}

_DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def get_session(
    app_name: str = "sensorlake",
    delta: bool = False,
    extra: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Master, memory and connector jars are configured through ``spark-submit``."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        # Spark's default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(_DELTA_SETTINGS if delta else {}),
        **(extra or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library-specific session setting, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_total_cores(spark)
    )


def get_state_partitions(spark: SparkSession) -> int:
    """Return the partition count for large streaming state. An autoscaling cluster may start with few cores."""
    return (
        get_total_cores(spark)
        if is_single_machine(spark)
        else get_shuffle_partitions(spark)
    )


def get_backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the file bytes per micro-batch for an unordered backlog, sized to limit reprocessing after a failure."""
    return get_setting(spark, BATCH_BYTES_PER_TASK) * get_state_partitions(spark)


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sensorlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a block and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast join threshold. Assumes narrow rows."""
    return row_count <= get_setting(spark, BROADCAST_ROWS)


def prepare_lookup(
    rows: DataFrame, at_most: int | None = None, store: bool = False
) -> DataFrame:
    """Prepare a lookup table with one row per key for joining to a large table with potentially skewed keys.

    Small tables are broadcast, based on the upper bound ``at_most`` if given, otherwise on the row count. Larger
    tables are joined from a checkpoint so that both sides are plain shuffles, which adaptive query execution requires
    to split skewed partitions. ``store`` truncates the lineage even if the table is known to be small.
    """
    spark = rows.sparkSession
    if store or at_most is None or not can_broadcast(spark, at_most):
        rows = materialize(rows)
    return (
        broadcast(rows)
        if can_broadcast(spark, rows.count() if at_most is None else at_most)
        else rows
    )
