"""Small DataFrame helpers shared by several operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnotnull, struct, when


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimiser inlines a plain projection into every filter that references it, which would parse a message a dozen
    times. It does not inline generator output, so the columns are passed through a single-row generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    # The generator's inputs must come first: when Spark prunes a struct's fields, it loses track of inputs after it.
    computed = df.select(
        *(column.alias(name) for name, column in columns.items()), *other_cols
    )
    return computed.select(*other_cols, inline(array(struct(*columns))))


def with_interval_index(
    df: DataFrame, output_col: str, value_col: str, splits_col: str, max_splits: int
) -> DataFrame:
    """Add the number of elements in the sorted array ``splits_col`` that are less than or equal to ``value_col``.

    The binary search is unrolled so that it runs in generated code. A null array gives null.
    """
    df = df.withColumn(output_col, when(isnotnull(splits_col), 0))
    for bit in reversed(range(max_splits.bit_length())):
        probe = f"{output_col} + {1 << bit}"
        df = df.withColumn(
            output_col,
            expr(
                f"if(try_element_at({splits_col}, {probe}) <= {value_col}, {probe}, {output_col})"
            ),
        )
    # Each step references the previous one three times, so a pushed-down predicate would grow exponentially.
    return with_columns_evaluated_once(df, **{output_col: col(output_col)})


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
