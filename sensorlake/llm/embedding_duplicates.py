"""Group embeddings by exact cosine similarity using dual-tree traversal of cover trees.

1. Identical vectors are deduplicated and weighted by their count.
2. Each vector is assigned to the cell of its nearest pivot. Traversing a cover tree of the cells against itself finds
   the cells that may contain a matching pair. The cells are packed into evenly sized blocks in that tree's order.
3. A cover tree is built for each block. Two blocks whose bounding balls lie entirely within the distance threshold are
   linked using their total counts, so a large group of near-duplicates is resolved without shuffling its vectors.
4. The remaining block pairs are traversed in Spark tasks. Adjacent blocks are shuffled together as a batch ("party"),
   so that one copy of a block serves many comparisons.

A traversal returns counts and a spanning forest instead of all matching pairs. The pivots only affect partitioning:
results are exact. Pruning efficiency depends on the data. Clustered vectors need few comparisons, but uniformly
distributed high-dimensional vectors are roughly equidistant, which makes the cost quadratic in the number of vectors.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from sensorlake.llm.arrays import sizes_to_offsets
from sensorlake.llm.components import connected_components, merge_labels, with_component
from sensorlake.llm.cover_tree import CoverTree, build_tree, find_close_node_pairs
from sensorlake.llm.frames import materialize_parquet
from sensorlake.sources.files import create_empty_df

_FINDING = "first_id long, n_close long, linked_id long"
_TREE = "block long, content binary, ids array<long>, root long, copies long, centre array<double>, radius double"
_MEETING = ("home_party", "visitor_party")
# Safety margin for bounding-ball checks, so that rounding errors never prune or accept a block pair.
_MARGIN = 1e-6


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    block_rows: int = 4096,
    max_pivots: int = 512,
    party_values: int = 1 << 21,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``vec_id``.

    ``n_links`` counts the other ids whose ``embedding`` has a cosine similarity of at least ``min_cosine`` with this
    one, in double precision. Vectors that are null, empty or zero, or contain a null or non-finite element, have no
    links, and vectors of different dimensions are never linked. Rows that share an id are deduplicated to the smallest
    valid vector. Rows with a null id are dropped, and other columns are ignored.

    Each task holds two batches of blocks. A batch has about ``party_values`` vector elements, and at least one block.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must lie between -1 and 1, not {min_cosine}")
    vectors = materialize_parquet(_deduplicate_by_id(embeddings))
    valid_vectors = vectors.filter("vector IS NOT NULL")
    distinct_vectors = materialize_parquet(
        valid_vectors.groupBy("vector").agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
    )

    matches = create_empty_df(embeddings.sparkSession, _FINDING)
    for (dimension,) in distinct_vectors.select(size("vector")).distinct().collect():
        blocks, block_pairs = _partition_into_blocks(
            distinct_vectors.filter(size("vector") == dimension),
            min_cosine,
            block_rows,
            max_pivots,
        )
        trees = materialize_parquet(_build_block_trees(blocks))
        blocks_per_batch = max(1, party_values // (block_rows * dimension))
        block_pairs = materialize_parquet(
            _prune_block_pairs(trees, block_pairs, min_cosine)
        )
        matches = matches.union(
            _link_whole_blocks(trees, block_pairs.filter("certain"))
        )
        matches = matches.union(
            _traverse(
                trees, block_pairs.filter("NOT certain"), min_cosine, blocks_per_batch
            )
        )
    matches = materialize_parquet(matches)

    components = connected_components(matches.select("first_id", "linked_id"))
    # Subtract one to exclude each vector's match with itself.
    counts = matches.groupBy("first_id").agg((F.sum("n_close") - 1).alias("n_links"))
    labels = materialize_parquet(with_component(counts, "first_id", components))
    valid_results = _map_to_canonical_ids(valid_vectors, distinct_vectors).join(
        labels, "first_id"
    )
    valid_results = valid_results.select(
        "vec_id", "n_links", col("component").alias("component_id")
    )
    invalid_results = vectors.filter("vector IS NULL").select(
        "vec_id", lit(0), "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    vector = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    rows = embeddings.select(col("vec_id").cast("long"), vector.alias("vector")).filter(
        "vec_id IS NOT NULL"
    )
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _map_to_canonical_ids(
    valid_vectors: DataFrame, distinct_vectors: DataFrame
) -> DataFrame:
    """Map each ``vec_id`` to the ``first_id`` of its vector. Only duplicated vectors need a join."""
    duplicates = valid_vectors.join(
        materialize_parquet(distinct_vectors.filter("copies > 1")), "vector"
    ).select("vec_id", "first_id")
    return duplicates.union(
        distinct_vectors.filter("copies = 1").select("first_id", "first_id")
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _partition_into_blocks(
    distinct_vectors: DataFrame, min_cosine: float, block_rows: int, max_pivots: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with their assigned ``block``, and the candidate block pairs (``visitor`` <= ``home``).

    Everything collected or broadcast here has at most one row per pivot.
    """
    spark = distinct_vectors.sparkSession
    sample = distinct_vectors.orderBy(xxhash64("first_id"), "first_id").limit(
        max_pivots
    )
    pivots = _l2_normalise(_to_scaled_matrix(sample.toArrow()["vector"]))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _l2_normalise(_to_scaled_matrix(batch["vector"]))
            cells = (points @ pivots.T).argmax(axis=1)
            distances = np.linalg.norm(points - pivots[cells], axis=1)
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    assignments = materialize_parquet(
        distinct_vectors.mapInArrow(
            assign_cells,
            f"{distinct_vectors.schema.toDDL()}, cell long, distance double",
        )
    )
    cell_stats = (
        assignments.groupBy("cell")
        .agg(count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cells, sizes, radii = (column.to_numpy() for column in cell_stats.columns)
    cell_tree = build_tree(pivots[cells], radii)

    # Give the cells consecutive row ranges and split those into blocks, so a skewed cell spans many blocks.
    offsets = sizes_to_offsets(sizes[cell_tree.order])
    cell_ranges = pa.table(
        {
            "cell": cells[cell_tree.order],
            "cell_start": offsets[:-1],
            "cell_size": sizes[cell_tree.order],
        }
    )
    block = floor(
        (col("cell_start") + pmod(xxhash64("first_id"), col("cell_size"))) / block_rows
    )
    blocks = assignments.join(broadcast(spark.createDataFrame(cell_ranges)), "cell")

    node_blocks = (
        np.column_stack(
            [offsets[cell_tree.first], offsets[cell_tree.first + cell_tree.size] - 1]
        )
        // block_rows
    )
    node_pairs = find_close_node_pairs(
        cell_tree, pivots[cells], cell_tree, pivots[cells], min_cosine
    )
    block_ranges = np.unique(
        np.vstack(
            [np.hstack([node_blocks[a], node_blocks[b]]) for a, b, _ in node_pairs]
        ),
        axis=0,
    )
    pairs = spark.createDataFrame(
        pa.table(
            list(block_ranges.T),
            ["first_home", "last_home", "first_visitor", "last_visitor"],
        )
    )
    pairs = pairs.withColumn(
        "home", explode(sequence("first_home", "last_home"))
    ).repartition("home")
    pairs = pairs.select(
        "home", explode(sequence("first_visitor", "last_visitor")).alias("visitor")
    )
    return (
        blocks.select(block.alias("block"), *distinct_vectors.columns),
        pairs.filter("visitor <= home").distinct(),
    )


@dataclass(frozen=True)
class _Block:
    """A bounded number of distinct vectors with their cover tree."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    tree: CoverTree

    def to_bytes(self) -> bytes:
        # A block is replicated to every batch pair that uses it, so serialize it as float32 when that is lossless.
        float32_vectors = self.vectors.astype(np.float32)
        vectors = (
            float32_vectors
            if np.array_equal(float32_vectors, self.vectors)
            else self.vectors
        )
        buffer = io.BytesIO()
        np.savez(buffer, self.ids, self.copies, vectors, *self.tree)
        return buffer.getvalue()

    @staticmethod
    def from_bytes(content: bytes) -> _Block:
        ids, copies, vectors, *tree = np.load(io.BytesIO(content)).values()
        return _Block(ids, copies, np.asarray(vectors, np.float64), CoverTree(*tree))


def _build_block_trees(blocks: DataFrame) -> DataFrame:
    """Return each non-empty block's serialized content, ids, smallest id (``root``), total count and bounding ball."""

    def build_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first_id")
        ids = rows["first_id"].to_numpy()
        copies = rows["copies"].to_numpy()
        vectors = _to_scaled_matrix(rows["vector"])
        points = _l2_normalise(vectors)
        centre = points.mean(axis=0)
        return pa.table(
            {
                "block": rows["block"][:1],
                "content": [
                    _Block(ids, copies, vectors, build_tree(points)).to_bytes()
                ],
                "ids": [ids],
                "root": ids[:1],
                "copies": [copies.sum()],
                "centre": [centre],
                "radius": [np.linalg.norm(points - centre, axis=1).max()],
            }
        )

    return blocks.groupBy("block").applyInArrow(build_block, _TREE)


def _prune_block_pairs(
    trees: DataFrame, block_pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Keep block pairs whose bounding balls allow a match, marking them ``certain`` if all vector pairs must match."""
    for side in ("home", "visitor"):
        ball_columns = (
            col(name).alias(f"{side}_{name}")
            for name in ("root", "copies", "centre", "radius")
        )
        block_pairs = block_pairs.join(
            trees.select(col("block").alias(side), *ball_columns), side
        )
    squared_diffs = zip_with(
        "home_centre", "visitor_centre", lambda left, right: (left - right) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    combined_radius = col("home_radius") + col("visitor_radius") + _MARGIN
    max_distance = math.sqrt(2 - 2 * min_cosine)
    candidates = block_pairs.filter(
        distance - combined_radius <= max_distance
    ).withColumn("certain", distance + combined_radius <= max_distance)
    return candidates.drop(
        "home_centre", "visitor_centre", "home_radius", "visitor_radius"
    )


def _link_whole_blocks(trees: DataFrame, certain_pairs: DataFrame) -> DataFrame:
    """Return matches for ``certain`` pairs: each vector counts all vectors in paired blocks and links via its root."""
    forward_counts = certain_pairs.select(
        col("home").alias("block"), col("visitor_copies").alias("n_close")
    )
    reverse_counts = certain_pairs.filter("home != visitor").select(
        "visitor", "home_copies"
    )
    totals = (
        forward_counts.union(reverse_counts)
        .groupBy("block")
        .agg(F.sum("n_close").alias("n_close"))
    )
    members = trees.join(totals, "block").select(explode("ids"), "n_close", "root")
    return members.union(certain_pairs.select("home_root", lit(0), "visitor_root"))


def _traverse(
    trees: DataFrame, block_pairs: DataFrame, min_cosine: float, party_blocks: int
) -> DataFrame:
    """Compare blocks in batches, returning a match count and a linked id per batch pair and matched vector."""

    def compare_batch_pair(batch_pair: pa.Table) -> pa.Table:
        block_ids = batch_pair["block"].to_pylist()
        blocks = {
            block_id: _Block.from_bytes(content.as_py())
            for block_id, content in zip(block_ids, batch_pair["content"])
        }
        matches = [
            _compare_blocks(blocks[left_id], blocks[right_id], min_cosine)
            for left_id, right_ids in zip(block_ids, batch_pair["visitors"].to_pylist())
            for right_id in right_ids
        ]
        return _aggregate_matches(*np.hstack([np.zeros((3, 0), np.int64), *matches]))

    batch_columns = {
        f"{side}_party": floor(col(side) / party_blocks) for side in ("home", "visitor")
    }
    batched_pairs = block_pairs.withColumns(batch_columns)
    left_blocks = batched_pairs.select(*_MEETING, col("home").alias("block"), "visitor")
    required_blocks = left_blocks.union(
        batched_pairs.select(*_MEETING, "visitor", lit(None))
    )
    block_comparisons = required_blocks.groupBy(*_MEETING, "block").agg(
        collect_list("visitor").alias("visitors")
    )
    return (
        block_comparisons.join(trees.select("block", "content"), "block")
        .groupBy(*_MEETING)
        .applyInArrow(compare_batch_pair, _FINDING)
    )


def _aggregate_matches(
    ids: np.ndarray, n_close: np.ndarray, linked_ids: np.ndarray
) -> pa.Table:
    """Aggregate the matches from several block pairs into one row per vector."""
    unique_ids, indices = np.unique(ids, return_inverse=True)
    counts = np.zeros(len(unique_ids), np.int64)
    np.add.at(counts, indices, n_close)
    labels = merge_labels(
        np.arange(len(unique_ids)), indices, np.searchsorted(unique_ids, linked_ids)
    )
    return pa.table(
        {"first_id": unique_ids, "n_close": counts, "linked_id": unique_ids[labels]}
    )


def _compare_blocks(left: _Block, right: _Block, min_cosine: float) -> np.ndarray:
    """Compare two blocks, or a block with itself, and return the stacked ids, match counts and linked ids."""
    left_weights = left.tree.node_sums(left.copies)
    right_weights = right.tree.node_sums(right.copies)
    left_counts = np.zeros_like(left_weights)
    right_counts = np.zeros_like(right_weights)
    ids, indices = np.unique(np.concatenate([left.ids, right.ids]), return_inverse=True)
    left_indices, right_indices = np.split(indices, [len(left.ids)])
    labels = np.arange(len(ids))

    for a, b, is_match in find_close_node_pairs(
        left.tree,
        _l2_normalise(left.vectors),
        right.tree,
        _l2_normalise(right.vectors),
        min_cosine,
    ):
        x = left.vectors[left.tree.centres(a[~is_match])]
        y = right.vectors[right.tree.centres(b[~is_match])]
        is_match[~is_match] = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        ) >= min_cosine
        a, b = a[is_match], b[is_match]
        np.add.at(left_counts, a, right_weights[b])
        np.add.at(right_counts, b, left_weights[a])
        labels = merge_labels(
            labels,
            left_indices[left.tree.centres(a)],
            right_indices[right.tree.centres(b)],
        )

    # A self-comparison visits every pair in both directions, so the right counts overwrite identical left counts.
    counts = np.zeros(len(ids), np.int64)
    for block, block_indices, node_counts in (
        (left, left_indices, left_counts),
        (right, right_indices, right_counts),
    ):
        counts[block_indices] = block.tree.point_sums(node_counts)
        points, centres = block.tree.stars(np.flatnonzero(node_counts))
        labels = merge_labels(labels, block_indices[points], block_indices[centres])
    return np.vstack([ids, counts, ids[labels]])[:, counts > 0]
