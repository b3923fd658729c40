"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    count,
    greatest,
    isnotnull,
    last,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from sensorlake.cluster import prepare_lookup
from sensorlake.operators.frames import union_all

_BUCKET_BITS = 16


def sample_per_group(
    df: DataFrame, group_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group, uniformly and without replacement. Smaller groups are returned in full.

    Adds ``sample_no`` and ``group_count``. Duplicate rows count separately, and the sample does not depend on row
    order or partitioning.

    Each group's rows are logically ordered by a content hash, and indices in that order are sampled. Row counts per
    hash bucket identify the bucket that holds each index, so only the sampled buckets are shuffled and sorted.
    """
    value_cols = [name for name in df.columns if name != group_col]
    hashed = df.withColumn(
        "bucket", shiftright(xxhash64(lit(seed), *value_cols), 64 - _BUCKET_BITS)
    )
    draws = _locate_draws(
        hashed.groupBy(group_col, "bucket").count(), group_col, size, seed
    )

    running_window = (
        Window.partitionBy(group_col, "bucket")
        .orderBy(*value_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = (
        hashed.join(draws, [group_col, "bucket"], "left_semi")
        .groupBy(group_col, "bucket", *value_cols)
        .agg(count("*").alias("copies"))
        .withColumn("end", F.sum("copies").over(running_window))
    )
    return (
        candidates.join(draws, [group_col, "bucket"])
        .filter(
            (col("place") >= col("end") - col("copies")) & (col("place") < col("end"))
        )
        .select(group_col, "sample_no", "group_count", *value_cols)
    )


def _locate_draws(
    bucket_counts: DataFrame, group_col: str, size: int, seed: int
) -> DataFrame:
    """Return one row per sampled index, with its bucket and its offset (``place``) within that bucket."""
    group_window = Window.partitionBy(group_col)
    bucket_starts = bucket_counts.select(
        group_col,
        "bucket",
        (F.sum("count").over(group_window.orderBy("bucket")) - col("count")).alias(
            "start"
        ),
    ).withColumn("place", col("start"))
    sampled_indices = (
        bucket_counts.groupBy(group_col)
        .agg(F.sum("count").alias("group_count"))
        .select(
            "*",
            posexplode(
                _sample_distinct_indices(
                    col("group_count"), size, xxhash64(lit(seed), group_col)
                )
            ),
        )
        .select(
            group_col,
            "group_count",
            (col("pos") + 1).alias("sample_no"),
            col("col").alias("place"),
        )
    )
    running_window = group_window.orderBy("place", "sample_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    located = union_all(bucket_starts, sampled_indices).select(
        group_col,
        "group_count",
        "sample_no",
        last("bucket", ignorenulls=True).over(running_window).alias("bucket"),
        (col("place") - last("start", ignorenulls=True).over(running_window)).alias(
            "place"
        ),
    )
    return prepare_lookup(located.filter(isnotnull("sample_no")))


def _sample_distinct_indices(
    population_size: Column, size: int, seed: Column
) -> Column:
    """Uniformly sample up to ``size`` distinct indices from ``[0, population_size)`` using Floyd's algorithm."""

    def draw_index(sampled: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64(seed, upper_bound), upper_bound + 1)
        return array_append(
            sampled,
            when(array_contains(sampled, candidate), upper_bound).otherwise(candidate),
        )

    upper_bounds = sequence(
        greatest(population_size - size, lit(0)), population_size - 1
    )
    return aggregate(upper_bounds, array().cast("array<bigint>"), draw_index)
