"""Per-key window calculations that stay parallel when the data is skewed by hot keys.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a factory id shared by many devices can account
for a third of a table. An :class:`OrderedSeries` splits such keys into slices of similar size and evaluates its windows
per slice. A second pass combines only a few rows from each slice to correct the results at slice boundaries. Results
are exact for any split points, and without a hot key the plan is a single plain window.

To list the readings at which a battery level rises::

    sensors = OrderedSeries.of(readings, keys=["sensor_id"], order=["event_time", "seq"])
    rises = sensors.with_neighbours(
        readings,
        reach=1,
        columns=lambda window: {"level_before": F.lag("battery").over(window)},
        keep=F.col("battery") > F.col("level_before"),
    )
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from sensorlake.functions.labels import all_of
from sensorlake.operators.slicing import (
    KEY_HASH,
    SLICE,
    SplitPoints,
    KeySample,
    key_hash,
)


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged into the overall result."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of ``value``, which is null for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``, which is null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``, which is null for empty input."""
    return MergeableAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedSeries:
    """A per-key row ordering. Methods are not limited to the sampled data; the sample only sets the split points.

    The order columns must be non-null and, except for :meth:`first_at_each_place`, unique within a key. Results may
    include helper columns that start with an underscore; keeping them lets the next call reuse the shuffle and sort.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SplitPoints | None = None
    subkeys: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedSeries:
        """Create a series sorted by ``order`` per key. Runs two lightweight jobs to sample ``df`` for hot keys."""
        return cls.from_sample(KeySample(df, keys, order), *order)

    @classmethod
    def from_sample(cls, sample: KeySample, *order: str) -> OrderedSeries:
        """Create a series from an existing sample, which several orderings can share."""
        return cls(sample.keys, order, sample.cuts(order))

    def within(self, *subkeys: str) -> OrderedSeries:
        """Return a series with the same ordering, further partitioned by ``subkeys``."""
        return replace(self, subkeys=subkeys)

    def first_at_each_place(self, df: DataFrame, *tie_breakers: str) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the first row by ``tie_breakers``."""
        if self.cuts is not None and self.cuts.crowded:
            # Duplicates cannot be split across slices, but Spark partially applies a rank filter before the shuffle.
            dedup_window = Window.partitionBy(*self.order, *self._series_keys).orderBy(
                *tie_breakers
            )
            return (
                df.withColumn("_copy", F.row_number().over(dedup_window))
                .filter(col("_copy") == 1)
                .drop("_copy")
            )
        window = Window.partitionBy(*self._slice_keys).orderBy(
            *self.order, *tie_breakers
        )
        is_duplicate = all_of(
            lag(name).over(window).eqNullSafe(col(name)) for name in self.order
        )
        return (
            self._sliced(df)
            .withColumn("_repeats", is_duplicate)
            .filter(~col("_repeats"))
            .drop("_repeats")
        )

    def with_previous(
        self, df: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add the previous row's ``value_col``; null at the start of a slice, for :meth:`with_neighbours` to fill."""
        return self._sliced(df).withColumn(
            output_col, lag(value_col).over(self._slice_window())
        )

    def with_neighbours(
        self,
        df: DataFrame,
        reach: int,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        keep: Column,
        among: Column | None = None,
    ) -> DataFrame:
        """Add window columns that look at most ``reach`` rows back or ahead, and return the rows that match ``keep``.

        ``columns(window)`` builds the columns. Filtering here avoids shuffling the other rows in the boundary
        correction pass. With ``among``, only matching rows count towards the reach, and the correction pass sees
        non-matching rows only if they are the first or last row of a slice.
        """
        slice_window = self._slice_window()
        if self.cuts is None:
            return (
                self._sliced(df).withColumns(dict(columns(slice_window))).filter(keep)
            )

        row_number = F.row_number().over(slice_window)
        slice_size = count("*").over(_unbounded_window(slice_window))
        distance = least(row_number - 1, slice_size - row_number)
        if among is not None:
            rank = count_if(among).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            rank_distance = least(
                rank - 1, count_if(among).over(_unbounded_window(slice_window)) - rank
            )
            distance = (
                when(distance == 0, 0).when(among, rank_distance).otherwise(2 * reach)
            )
        boundary_distance = when(isnull(SLICE), 2 * reach).otherwise(distance)
        per_slice = self._sliced(df).withColumns(
            {**columns(slice_window), "_rows_to_cut": boundary_distance}
        )

        # Rows within ``reach`` of a boundary depend only on rows within ``2 * reach`` of one, so only those need to
        # share a window partition.
        needs_correction = col("_rows_to_cut") < reach
        is_near_boundary = col("_rows_to_cut") < 2 * reach
        corrected_cols = {
            name: when(needs_correction, column).otherwise(col(name))
            for name, column in columns(
                self._window([*self._series_keys, "_own_group"])
            ).items()
        }
        candidates = per_slice.filter(keep | is_near_boundary).withColumn(
            "_own_group", self._own_group_unless(is_near_boundary)
        )
        return (
            candidates.withColumns(corrected_cols)
            .filter(keep)
            .drop("_rows_to_cut", "_own_group")
        )

    def with_totals(
        self,
        df: DataFrame,
        before: Mapping[str, MergeableAggregate] | None = None,
        after: Mapping[str, MergeableAggregate] | None = None,
        overall: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add per-key aggregates over the rows strictly before each row, strictly after it, or overall."""
        before, after, overall = before or {}, after or {}, overall or {}
        aggs = {**before, **after, **overall}

        def build_windows(
            keys: Sequence[str], order: Sequence[str]
        ) -> dict[str, WindowSpec]:
            # An expanding frame is evaluated in one pass, so "after" uses the same frame in descending order.
            preceding = Window.partitionBy(*keys).rowsBetween(
                Window.unboundedPreceding, -1
            )
            return {
                **dict.fromkeys(before, preceding.orderBy(*order)),
                **dict.fromkeys(after, preceding.orderBy(*map(desc, order))),
                **dict.fromkeys(overall, _unbounded_window(preceding.orderBy(*order))),
            }

        slice_windows = build_windows(self._slice_keys, self.order)
        sliced = self._sliced(df)
        per_slice = sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_windows[name])
                for name, agg in aggs.items()
            }
        )
        if self.cuts is None:
            return per_slice

        # One row per slice of a hot key, so the number of split points bounds the broadcast size.
        # Wrapping the join key in a struct makes the join null-safe.
        slice_id = when(isnotnull(SLICE), struct(SLICE, *self._series_keys))
        key_windows = build_windows(self._series_keys, [SLICE])
        cross_slice_totals = (
            sliced.filter(isnotnull(SLICE))
            .groupBy(SLICE, *self._series_keys)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(
                slice_id.alias("_slice_id"),
                *(
                    agg.aggregate(name).over(key_windows[name]).alias(f"_across_{name}")
                    for name, agg in aggs.items()
                ),
            )
        )
        # Overall totals already include the row's own slice. The others must be merged with the per-slice result.
        merged_cols = {
            name: (coalesce if name in overall else agg.combine)(
                col(f"_across_{name}"), col(name)
            )
            for name, agg in aggs.items()
        }
        joined = per_slice.withColumn("_slice_id", slice_id).join(
            broadcast(cross_slice_totals), "_slice_id", "left"
        )
        return joined.withColumns(merged_cols).select(*per_slice.columns)

    def runs(
        self,
        df: DataFrame,
        carried: Sequence[str],
        continues: Callable[[Column, Column], Column],
        measures: Mapping[str, MergeableAggregate] | None = None,
        min_size: int = 1,
    ) -> DataFrame:
        """Return one row per maximal run of at least ``min_size`` consecutive rows where ``continues(a, b)`` holds.

        Each row is represented by a struct of the order columns and the ``carried`` columns. The result has the keys,
        ``size``, the ``measures``, and four such structs: the run's ``first`` and ``last`` row, and the rows
        ``before`` and ``after`` it, which are null at the ends of the series.
        """
        measures = measures or {}
        segments = self._rows_as_pieces(df, carried, continues, measures)
        runs = self._joined(segments, self._slice_keys, measures, min_size)
        if self.cuts is not None:
            # Group the first and last run of each slice by key for merging. Every other run gets its own group.
            group_keys = [*self._series_keys, "_own_group"]
            window = self._window(group_keys)
            segments = (
                runs.withColumns({name: col(f"first.{name}") for name in self.order})
                .withColumn(
                    "_own_group",
                    self._own_group_unless(isnotnull(SLICE) & _is_open_ended()),
                )
                .withColumns(
                    {
                        "before": coalesce("before", lag("last").over(window)),
                        "after": coalesce("after", lead("first").over(window)),
                    }
                )
            )
            runs = self._joined(
                _with_run_boundaries(segments, continues),
                group_keys,
                measures,
                min_size,
            )
        boundary_cols = ("first", "last", "before", "after")
        return runs.filter(col("size") >= min_size).select(
            *self._series_keys, *boundary_cols, "size", *measures
        )

    def _rows_as_pieces(
        self,
        df: DataFrame,
        carried: Sequence[str],
        continues: Callable[[Column, Column], Column],
        measures: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """Convert each row to a run segment, with the previous and next row in its slice."""
        slice_window = self._slice_window()
        struct_cols = (*self.order, *carried)

        def get_neighbour(offset: int) -> Column:
            fields = {
                name: lead(name, offset).over(slice_window) for name in struct_cols
            }
            exists = fields[self.order[0]].isNotNull()
            return when(
                exists, struct(*(field.alias(name) for name, field in fields.items()))
            )

        window_cols = {
            "before": get_neighbour(-1),
            "after": get_neighbour(1),
            "_number": F.row_number().over(slice_window),
        }
        row_cols = dict.fromkeys(("first", "last"), struct(*struct_cols)) | {
            name: agg.value for name, agg in measures.items()
        }
        segments = _with_run_boundaries(
            self._sliced(df).withColumns(window_cols).withColumns(row_cols), continues
        )

        # Run size is the last row number minus the one before the first. Interior rows are only needed for measures.
        row_number = col("_number")
        is_start = col("_opens")
        is_end = col("_closes")
        with_size = segments.withColumn(
            "size",
            when(is_end, row_number).otherwise(0)
            - when(is_start, row_number - 1).otherwise(0),
        )
        return with_size if measures else with_size.filter(is_start | is_end)

    def _joined(
        self,
        segments: DataFrame,
        group_keys: Sequence[str],
        measures: Mapping[str, MergeableAggregate],
        min_size: int,
    ) -> DataFrame:
        """Merge each group's consecutive segments into runs. Runs that cannot reach ``min_size`` are dropped early."""
        is_start = col("_opens")
        is_end = col("_closes")
        boundary_conditions = {
            "first": is_start,
            "before": is_start,
            "last": is_end,
            "after": is_end,
        }
        can_reach_min_size = (col("size") >= min_size) | _is_open_ended()
        return (
            segments.filter(~is_start | ~is_end | can_reach_min_size)
            .withColumns(
                {
                    name: when(condition, col(name))
                    for name, condition in boundary_conditions.items()
                }
            )
            .withColumn(
                "_run",
                count_if(is_start).over(
                    self._window(group_keys).rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*group_keys, "_run")
            .agg(
                F.sum("size").alias("size"),
                *(any_value(name, True).alias(name) for name in boundary_conditions),
                *(agg.aggregate(name).alias(name) for name, agg in measures.items()),
            )
            .filter(can_reach_min_size)
        )

    @property
    def _series_keys(self) -> tuple[str, ...]:
        return (*self.keys, *self.subkeys)

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        return (KEY_HASH, *(() if self.cuts is None else (SLICE,)), *self._series_keys)

    def _window(self, partition_cols: Sequence[Column | str]) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _slice_window(self) -> WindowSpec:
        return self._window(self._slice_keys)

    def _own_group_unless(self, needs_merge: Column) -> Column:
        return when(~needs_merge, struct(*self.order))

    def _sliced(self, df: DataFrame) -> DataFrame:
        if KEY_HASH in df.columns:
            return df
        hashed = df.withColumn(KEY_HASH, key_hash(self.keys))
        return hashed if self.cuts is None else self.cuts.with_slice(hashed)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _is_open_ended() -> Column:
    return isnull("before") | isnull("after")


def _with_run_boundaries(
    segments: DataFrame, continues: Callable[[Column, Column], Column]
) -> DataFrame:
    def is_run_boundary(earlier: str, later: str) -> Column:
        is_same_run = (
            isnotnull(earlier) & isnotnull(later) & continues(col(earlier), col(later))
        )
        return ~coalesce(is_same_run, lit(False))

    return segments.withColumns(
        {
            "_opens": is_run_boundary("before", "first"),
            "_closes": is_run_boundary("last", "after"),
        }
    )
