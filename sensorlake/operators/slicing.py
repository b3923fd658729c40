"""Handle data skew: detect hot keys that exceed one task's share of rows, and compute split points to slice them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, lit, struct, xxhash64

from sensorlake.cluster import HOT_KEY_ROWS, get_setting, get_shuffle_partitions
from sensorlake.operators.frames import with_interval_index

KEY_HASH, SLICE = "_key_hash", "_slice"

# The sample has about _SAMPLES_PER_SLICE * _SLICES_PER_TASK rows per task, so at most 1.3 million. The sample size
# and the number of split points depend on cluster parallelism, not on data volume.
_SAMPLES_PER_SLICE = 16
_SLICES_PER_TASK = 4
_MAX_TASKS = 20_000
_SAMPLE_SEED = 7


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys for use as a leading sort column: Spark sorts numbers much faster than ids with a common prefix.

    Hash collisions are harmless, as the colliding keys just share split points.
    """
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class SplitPoints:
    """Sorted split points (``_cuts``) per hot key. ``crowded`` is true if rows tied on the sort key fill a slice."""

    table: DataFrame
    keyed: bool
    order: tuple[str, ...]
    most_per_key: int
    crowded: bool

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, which increases in sort order. It is null for keys that are not split."""
        if self.keyed:
            df = df.join(broadcast(self.table), KEY_HASH, "left")
        else:
            df = df.withColumn("_cuts", self.table.select("_cuts").scalar())
        with_sort_key = df.withColumn("_place", struct(*self.order))
        return with_interval_index(
            with_sort_key, SLICE, "_place", "_cuts", self.most_per_key
        ).drop("_cuts", "_place")


class KeySample:
    """A small sample of a table's keys and candidate sort ``columns``.

    The sample is collected to the driver, so later stages and retried tasks all use the same split points. A key is
    hot if it has more than ``hot_key_rows`` rows, by default one shuffle task's share. If ``keys`` is empty, the
    whole table is treated as one key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        hot_key_rows: int | None = None,
    ):
        spark, row_count = df.sparkSession, df.count()
        if hot_key_rows is None:
            hot_key_rows = max(
                row_count // min(get_shuffle_partitions(spark), _MAX_TASKS),
                get_setting(spark, HOT_KEY_ROWS),
            )
        rows_per_slice = max(1, hot_key_rows // _SLICES_PER_TASK)
        self.keys = tuple(keys)
        self._rows = df.select(key_hash(keys).alias(KEY_HASH), *columns)
        self._per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        self._sample = None
        if row_count > hot_key_rows:
            self._sample = self._rows.sample(
                self._per_slice / rows_per_slice, _SAMPLE_SEED
            ).toArrow()

    def cuts(self, order: Sequence[str]) -> SplitPoints | None:
        """Return points that split each hot key into similar-sized slices by ``order``, or ``None`` if none is hot."""
        if self._sample is None:
            return None
        sorted_sample = self._sample.sort_by(
            [(name, "ascending") for name in (KEY_HASH, *order)]
        )
        hashes, starts, sizes = np.unique(
            sorted_sample[KEY_HASH].to_numpy(), return_index=True, return_counts=True
        )
        step = self._per_slice
        is_hot = sizes > step * _SLICES_PER_TASK
        indices = [
            np.arange(start + step, start + size, step)
            for start, size in zip(starts[is_hot], sizes[is_hot])
        ]
        if not indices:
            return None

        bounds = sorted_sample.select([KEY_HASH, *order]).take(np.concatenate(indices))
        bounds_per_key = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, indices)]),
            bounds.select(order).to_struct_array().combine_chunks(),
        )
        schema = self._rows.select(
            KEY_HASH, array(struct(*order)).alias("_cuts")
        ).schema
        return SplitPoints(
            table=self._rows.sparkSession.createDataFrame(
                pa.table([hashes[is_hot], bounds_per_key], schema.names), schema
            ),
            keyed=bool(self.keys),
            order=tuple(order),
            most_per_key=max(map(len, indices)),
            crowded=len(bounds.group_by(bounds.column_names).aggregate([]))
            < len(bounds),
        )
