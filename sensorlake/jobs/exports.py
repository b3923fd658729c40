"""Export named results for a front end to display."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.files import OutputFolder


def export(results: Mapping[str, DataFrame], folder: str) -> None:
    """Write each result as Parquet to a new subfolder named after it. Most are tiny, so the jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(df.write.parquet),
                f"{folder}/{name}",
            )
            for name, df in results.items()
        ]
    for future in futures:
        future.result()


class RollingExporter:
    """Exports to numbered folders under ``root``. A front end reads the latest one with a ``_SUCCESS`` marker.

    Of the folders written by this instance, only the ``keep`` most recent are retained.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self._spark = spark
        self._root = root
        self._keep = keep
        self._written: deque[OutputFolder] = deque()

    def __call__(self, results: Mapping[str, DataFrame]) -> None:
        folder = OutputFolder(self._spark, self._root, "panels")
        export(results, folder.path)
        folder.mark_finished()
        self._written.append(folder)
        if len(self._written) > self._keep:
            self._written.popleft().remove()
