"""Connected components, computed on Spark for a full graph or in memory for a task's bounded subgraph."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from sensorlake.llm.frames import materialize_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its smallest reachable id as ``component``.

    Nodes whose id is their component id are omitted. Large-star and small-star steps alternate until the graph is a
    set of stars (Kiveris et al., "Connected components in MapReduce and beyond"), which takes few iterations even for
    a long chain. Each iteration is materialized. Neighbours are reduced to their minimum map-side and never collected,
    and the joins are plain shuffle joins, so adaptive execution can split the skewed partition of a high-degree node.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("child"),
        least(*endpoint_columns).alias("parent"),
    ).filter("child != parent")
    steps = cycle((_large_star, _small_star))
    while True:
        edges = materialize_parquet(edges.distinct())
        unconverged = materialize_parquet(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges.toDF("node", "component")
        edges = next(steps)(edges, unconverged)


def with_component(df: DataFrame, join_key: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in column ``join_key``."""
    joined = df.join(components, col(join_key) == col("node"), "left")
    return joined.withColumn("component", coalesce("component", join_key)).drop("node")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star, each with its smallest neighbour."""
    child_entry = struct(col("child").alias("node"), "parent")
    parent_entry = struct(
        col("parent").alias("node"), lit(None).cast("long").alias("parent")
    )
    by_node = edges.select(inline(array(child_entry, parent_entry))).groupBy("node")
    degrees = by_node.agg(F.min("parent").alias("least"), count("*").alias("degree"))
    return degrees.filter("least IS NOT NULL AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(unsettled, col("parent") == col("node"), "left")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    joined = edges.join(unsettled, col("child") == col("node"), "left")
    child = when(col("parent") > col("least"), col("parent")).otherwise(col("child"))
    return joined.select(
        child.alias("child"), coalesce("least", "parent").alias("parent")
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along the given edges. ``labels`` maps each index to the smallest index in its component."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels
