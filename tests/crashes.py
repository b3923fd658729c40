"""Fault injection helpers for crash recovery tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorlake.sources.files import OutputFolder


def simulate_crash_before_commit(checkpoint: str) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def crash_while_writing(path_part: str) -> Iterator[None]:
    """Crash the block on a write to a path containing ``path_part``, leaving all new files but no success marker."""
    original_write = OutputFolder.write

    def write_and_fail(folder, writer):
        original_write(folder, writer)
        if path_part in folder.path:
            Path(folder.path, "_SUCCESS").unlink()
            raise OSError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up power cut"
    ):
        patch.setattr(OutputFolder, "write", write_and_fail)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle output and cached RDD blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
