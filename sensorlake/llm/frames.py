"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
)

from sensorlake.cluster import new_scratch_path

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, below the partition id.
_ROW_BITS = 33


def clean_text(column: str = "text") -> Column:
    """Apply the text cleanup all operators use: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the cleaned ``text``, so no other column is read or collides with a temporary one."""
    return docs.select(col("doc_id").cast("long"), clean_text().alias("text"))


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, ignoring other values and dropping ids with conflicting labels."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_column).isin(0, 1)
    )
    bounds = valid_labels.groupBy("doc_id").agg(
        F.min(label_column).alias("low"), F.max(label_column).alias("high")
    )
    return bounds.filter("low = high").select(
        "doc_id", col("low").cast("int").alias("label")
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and has a known size, which Spark uses to pick a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def compute_partition_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Return ``partition_start`` for each ``partition`` in ``df``: the sum of ``size`` over all preceding partitions.

    The result has one row per Spark partition regardless of data volume, so it carries a broadcast hint.
    """
    totals = df.groupBy("partition").agg(F.sum(size).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(lit(0)).orderBy("partition"))
    return broadcast(
        totals.select(
            "partition", (running_total - col("total")).alias("partition_start")
        )
    )


def with_row_index(
    df: DataFrame, index_column: str, *order_by: Column | str
) -> DataFrame:
    """Add a zero-based row index in the given order, using a distributed sort instead of a global window."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize_parquet(
        sorted_df.withColumn(index_column, monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("partition", shiftright(index_column, _ROW_BITS))
    row_index = col("partition_start") + col(index_column) % (1 << _ROW_BITS)
    return indexed_df.join(
        compute_partition_offsets(indexed_df, lit(1)), "partition"
    ).select(*df.columns, row_index.alias(index_column))
