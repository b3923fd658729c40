"""Test cover trees and duplicate groups against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import embedding_duplicates, queries
from sensorlake.llm.cover_tree import CoverTree, build_tree, find_close_node_pairs
from sensorlake.llm.embedding_duplicates import find_embedding_groups
from sensorlake.llm.inputs import table
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, reference_components


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(seed, dimensions):
    """Generate tight and loose clusters, exact and scaled duplicates, and unclustered vectors."""
    rng = np.random.default_rng(seed)
    centres = normalise_vectors(rng.normal(size=(5, dimensions)))
    spreads = np.array([0, 0.02, 0.15, 0.25, 0.4]) / math.sqrt(dimensions)
    clusters = [
        centre + spread * rng.normal(size=(80, dimensions))
        for centre, spread in zip(centres, spreads)
    ]
    return rng.permutation(
        np.vstack([*clusters, 3 * clusters[1][:10], rng.normal(size=(150, dimensions))])
    )


def embeddings(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def reference_duplicate_groups(ids, vectors, min_cosine=0.95):
    adjacency = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= min_cosine
    components = reference_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, row.sum() - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, row in zip(ids, adjacency)
    ]


def members(tree, node):
    return tree.order[tree.first[node] : tree.first[node] + tree.size[node]]


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_tree_satisfies_nesting_covering_and_separation_with_halving_radii(dimensions):
    points = normalise_vectors(make_clustered_vectors(0, dimensions))
    tree = build_tree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for node in np.flatnonzero(tree.radius > 1e-5):
        children = tree.children(np.array([node]))
        assert (
            np.concatenate([members(tree, child) for child in children]).tolist()
            == members(tree, node).tolist()
        )
        distances = np.linalg.norm(
            points[members(tree, node)] - points[tree.centres(node)], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        child_scale = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = points[tree.centres(children)]
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.radius[children].max() <= child_scale < centre_distances.min()


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.95, 0.9999])
def test_traversal_finds_each_close_pair_once_without_false_positives(
    dimensions, min_cosine
):
    left_points, right_points = np.split(
        normalise_vectors(make_clustered_vectors(1, dimensions)), 2
    )
    left = build_tree(left_points)
    right = build_tree(right_points)
    node_pairs = [
        pair
        for a, b, _ in find_close_node_pairs(
            left, left_points, right, right_points, min_cosine
        )
        for pair in zip(a, b)
    ]
    pair_counts = Counter(
        (x, y)
        for a, b in node_pairs
        for x in members(left, a)
        for y in members(right, b)
    )
    assert pair_counts == Counter(
        map(tuple, np.argwhere(left_points @ right_points.T >= min_cosine))
    )
    assert len(node_pairs) < len(pair_counts)


def test_traversal_of_unclustered_vectors_takes_few_steps(monkeypatch):
    left_points, right_points = np.split(
        normalise_vectors(np.random.default_rng(0).normal(size=(6000, 64))), 2
    )
    left = build_tree(left_points)
    right = build_tree(right_points)
    original_children, calls = CoverTree.children, []
    monkeypatch.setattr(
        CoverTree,
        "children",
        lambda tree, nodes: calls.append(nodes) or original_children(tree, nodes),
    )
    assert not list(find_close_node_pairs(left, left_points, right, right_points, 0.95))
    assert len(calls) < 10 < (left.size > 1).sum()


@pytest.mark.parametrize("dimensions", [32, 768])
@pytest.mark.parametrize("min_cosine", [0.6, 0.95, 0.999999])
def test_large_traversal_steps_resolve_cosines_beyond_float32_precision(
    dimensions, min_cosine
):
    left_points, orthogonal = np.split(
        normalise_vectors(np.random.default_rng(0).normal(size=(1600, dimensions))), 2
    )
    orthogonal = normalise_vectors(
        orthogonal - left_points * (orthogonal * left_points).sum(axis=1, keepdims=True)
    )
    cosines = min_cosine + np.resize([1e-9, -1e-9], (len(orthogonal), 1))
    right_points = cosines * left_points + np.sqrt(1 - cosines**2) * orthogonal
    left = build_tree(left_points)
    right = build_tree(right_points)
    node_pairs = [
        pair
        for a, b, _ in find_close_node_pairs(
            left, left_points, right, right_points, min_cosine
        )
        for pair in zip(a, b)
    ]
    pair_counts = Counter(
        (x, y)
        for a, b in node_pairs
        for x in members(left, a)
        for y in members(right, b)
    )
    assert pair_counts == Counter(
        map(tuple, np.argwhere(left_points @ right_points.T >= min_cosine))
    )


@pytest.mark.parametrize(
    ("dimensions", "block_rows", "party_blocks"), [(4, 48, 1), (64, 48, 5), (4, 2, 100)]
)
def test_groups_across_many_blocks_match_brute_force(
    spark, dimensions, block_rows, party_blocks
):
    vectors = make_clustered_vectors(2, dimensions)[: 100 * block_rows]
    ids = [7 * index - 100 for index in range(len(vectors))]
    options = {
        "block_rows": block_rows,
        "max_pivots": 40,
        "party_values": party_blocks * block_rows * dimensions,
    }
    groups = find_embedding_groups(
        embeddings(spark, zip(ids, vectors.tolist())), **options
    )
    assert_same_rows(groups, reference_duplicate_groups(ids, vectors))


def test_block_is_serialized_as_float32_only_when_lossless():
    double_precision = normalise_vectors(
        np.random.default_rng(0).normal(size=(200, 64))
    )
    single_precision = double_precision.astype(np.float32).astype(np.float64)
    with_underflow = np.append(single_precision.ravel()[:-1], 1e-300).reshape(
        single_precision.shape
    )
    sizes = []
    for vectors in (single_precision, double_precision, with_underflow):
        block = embedding_duplicates._Block(
            np.arange(200),
            np.ones(200, np.int64),
            vectors,
            build_tree(normalise_vectors(vectors)),
        )
        restored = block.from_bytes(block.to_bytes()).vectors
        assert restored.dtype == np.float64 and np.array_equal(restored, vectors)
        sizes.append(len(block.to_bytes()))
    assert sizes[0] < 0.6 * sizes[1]


def test_blocks_of_distant_clusters_are_never_paired(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(np.eye(20), 50, axis=0) + 0.01 * rng.normal(size=(1000, 20))
    distinct_df = spark.createDataFrame(
        pa.table({"vector": vectors.tolist(), "first_id": range(1000)})
    )
    blocks, pairs = embedding_duplicates._partition_into_blocks(
        distinct_df, 0.95, block_rows=50, max_pivots=200
    )
    assert {row["count"] for row in blocks.groupBy("block").count().collect()} == {50}
    assert pairs.count() == 20


def test_near_duplicate_blocks_are_linked_without_traversal(spark, monkeypatch):
    rng = np.random.default_rng(0)
    near_duplicates = np.ones(16) + 0.02 * rng.normal(size=(600, 16))
    vectors = rng.permutation(
        np.vstack([near_duplicates, near_duplicates[:40], rng.normal(size=(60, 16))])
    )
    original_traverse = embedding_duplicates._traverse
    block_pair_counts = []

    def traverse_spy(trees, block_pairs, *args):
        block_pair_counts.append(block_pairs.count())
        return original_traverse(trees, block_pairs, *args)

    monkeypatch.setattr(embedding_duplicates, "_traverse", traverse_spy)
    groups = find_embedding_groups(
        embeddings(spark, enumerate(vectors.tolist())), block_rows=30, max_pivots=660
    )
    assert_same_rows(groups, reference_duplicate_groups(range(len(vectors)), vectors))
    # At least 19 of the 22 blocks contain only near-duplicates.
    assert sum(block_pair_counts) <= math.comb(23, 2) - math.comb(20, 2)


def test_handles_edge_case_vectors_and_cosine_exactly_at_threshold(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [3.0, None],
        [3.0, math.nan],
        [math.inf, 4.0],
        [math.inf, 4.0],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (2, [4.0, 3.0]),
        (2, [4.0, 3.0]),
        (2, None),
        (3, [4.0, 2.99]),
        (None, [3.0, 4.0]),
    ]
    rows += [
        (4, [3.0, 4.0, 0.0]),
        (5, [3e300, 4e300, 0.0]),
        (6, [3e-300, 4e-300, -0.0]),
        *enumerate(invalid, 10),
    ]
    expected = [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)]
    expected += [(4, 2, 4, True), (5, 2, 4, False), (6, 2, 4, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(10, 18)]
    assert_same_rows(
        find_embedding_groups(embeddings(spark, rows), min_cosine=0.96), expected
    )


def test_large_blocks_handle_duplicate_ids_and_invalid_rows(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors(3, 32),
            np.random.default_rng(0).normal(size=(1400, 32)),
        ]
    )
    rows = list(enumerate(vectors.tolist()))
    invalid_rows = [
        (None, rows[0][1]),
        (0, None),
        (-1, None),
        (-2, []),
        (-3, [math.nan] * 32),
    ]
    expected = reference_duplicate_groups(range(len(vectors)), vectors) + [
        (vec_id, 0, vec_id, True) for vec_id in (-1, -2, -3)
    ]
    assert_same_rows(
        find_embedding_groups(
            embeddings(spark, rows + rows[:50] + invalid_rows), block_rows=1000
        ),
        expected,
    )


def test_empty_table_has_no_groups(spark):
    assert find_embedding_groups(embeddings(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_data):
    rows = table(spark, tiny_data, "embeddings").collect()
    expected = reference_duplicate_groups(
        [row.vec_id for row in rows], np.array([row.embedding for row in rows])
    )
    assert_same_rows(queries.embedding_duplicates(spark, tiny_data), expected)
