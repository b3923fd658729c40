"""Connected components of adjacent grid cells, with no limit on path length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode

from sensorlake.cluster import prepare_lookup, materialize
from sensorlake.functions.grid import AXIS_BITS, cell_to_tile

_TILE_BITS = 8
_GROWTH_BITS = 2


def label_components(edges: DataFrame, tile_bits: int = _TILE_BITS) -> DataFrame:
    """Label each cell with the smallest cell id in its connected component, as columns ``cell`` and ``component``.

    ``edges`` holds packed cell ids ``a`` and ``b`` that are equal or adjacent. The grid is partitioned into tiles,
    each labelled by one task whose work is bounded by the tile's area. The remaining cross-tile edges are resolved
    recursively on larger tiles, so the number of passes depends on the size of the grid rather than on path length.
    """
    edges = materialize(edges)
    is_same_tile = cell_to_tile(col("a"), tile_bits) == cell_to_tile(
        col("b"), tile_bits
    )
    border_cells = (
        edges.filter(~is_same_tile)
        .select(explode(array("a", "b")).alias("a"))
        .withColumn("b", col("a"))
    )
    local_components = materialize(
        _label_within_tiles(
            edges.filter(is_same_tile).unionByName(border_cells), tile_bits
        )
    )
    if tile_bits >= AXIS_BITS:
        return local_components

    cross_edges = edges.filter(~is_same_tile)
    for endpoint in ("a", "b"):
        cross_edges = cross_edges.join(
            local_components.toDF(endpoint, f"piece_{endpoint}"), endpoint
        )
    cross_edges = materialize(
        cross_edges.select(
            col("piece_a").alias("a"), col("piece_b").alias("b")
        ).distinct()
    )
    cross_edge_count = cross_edges.count()
    if cross_edge_count == 0:
        return local_components

    merged_components = label_components(
        cross_edges, min(AXIS_BITS, tile_bits + _GROWTH_BITS)
    ).toDF("component", "joined")
    return local_components.join(
        prepare_lookup(merged_components, at_most=2 * cross_edge_count),
        "component",
        "left",
    ).select("cell", coalesce("joined", "component").alias("component"))


def _label_within_tiles(edges: DataFrame, tile_bits: int) -> DataFrame:
    # Defined locally so that it is pickled by value and executors do not need this package installed.
    def label_tile(tile: pa.Table) -> pa.Table:
        cells, endpoints = np.unique(
            np.concatenate([tile["a"].to_numpy(), tile["b"].to_numpy()]),
            return_inverse=True,
        )
        a, b = np.split(endpoints, 2)
        root = np.arange(len(cells))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.table({"cell": cells, "component": cells[root]})

    tiles = edges.withColumn("tile", cell_to_tile(col("a"), tile_bits)).groupBy("tile")
    return tiles.applyInArrow(label_tile, "cell bigint, component bigint")
