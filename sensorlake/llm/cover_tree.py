"""Cover tree construction and dual-tree traversal for bounded sets of unit vectors.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor". Distances are Euclidean. For unit vectors, a
cosine similarity of ``c`` corresponds to a distance of ``sqrt(2 - 2c)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sensorlake.llm.arrays import group_keys, concat_ranges

# Slack on cosine bounds, so that rounding error never causes a pair to be pruned or accepted.
_TOLERANCE = 1e-11
# Below this scale, points become leaves instead of being clustered further.
_MIN_SCALE = 1e-6
_BATCH_ROWS = 256
# Adding this many rows to a large matrix product is cheaper than one more traversal step.
_SMALL_NODE_POINTS = 16


class CoverTree(NamedTuple):
    """A cover tree stored as parallel node arrays, root first. A node covers ``order[first : first + size]``.

    A node's children cover it with balls of at most half its level's radius. Their centres are further apart than
    that, and the first child shares its parent's centre. Levels without a split are skipped. A leaf is its own child.
    """

    order: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: (
        np.ndarray
    )  # Measured covering radius, often much smaller than the radius of the node's level.
    first_child: np.ndarray
    child_count: np.ndarray

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each node's centre point."""
        return self.order[self.first[nodes]]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return all children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def opened(self, nodes: np.ndarray, expand_mask: np.ndarray) -> np.ndarray:
        """Return ``nodes`` with the internal nodes in ``expand_mask`` recursively replaced by their children."""
        while (should_expand := expand_mask[nodes] & (self.size[nodes] > 1)).any():
            nodes = np.concatenate(
                [nodes[~should_expand], self.children(nodes[should_expand])]
            )
        return nodes

    def node_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-point values over the points in each node."""
        prefix_sums = np.append(0, np.cumsum(values[self.order]))
        return prefix_sums[self.first + self.size] - prefix_sums[self.first]

    def point_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-node values over the nodes that cover each point."""
        deltas = np.zeros(len(self.order) + 1, np.int64)
        np.add.at(deltas, self.first, values)
        np.subtract.at(deltas, self.first + self.size, values)
        return np.cumsum(deltas)[np.argsort(self.order)]

    def stars(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from every point in the given nodes to its node's centre, as two parallel arrays."""
        sizes = self.size[nodes]
        return self.order[concat_ranges(self.first[nodes], sizes)], np.repeat(
            self.centres(nodes), sizes
        )


def build_tree(points: np.ndarray, point_radii: np.ndarray | None = None) -> CoverTree:
    """Build a cover tree over the rows of ``points``. With ``point_radii``, each point is a ball of that radius."""
    point_radii = np.zeros(len(points)) if point_radii is None else point_radii
    order = np.arange(len(points))
    nodes = [(0, len(points), 4.0)]
    radii, children = [], []
    # Children are appended to the list during iteration, so the tree is built breadth-first.
    for node, (first, size, scale) in enumerate(nodes):
        members = order[first : first + size]
        if size == 1:
            radii.append(point_radii[members[0]])
            children.append((node, 1))
            continue
        distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
        radii.append((distances + point_radii[members]).max())
        scale /= 2
        while scale >= max(distances.max(), _MIN_SCALE):
            scale /= 2
        member_order, offsets = group_keys(
            _assign_centres(points[members], scale)
            if scale >= _MIN_SCALE
            else np.arange(size)
        )
        order[first : first + size] = members[member_order]
        children.append((len(nodes), len(offsets) - 1))
        nodes += [
            (first + start, stop - start, scale)
            for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
        ]
    starts, sizes, _ = zip(*nodes, strict=True)
    return CoverTree(
        order, np.array(starts), np.array(sizes), np.array(radii), *np.array(children).T
    )


def _assign_centres(points: np.ndarray, scale: float) -> np.ndarray:
    """Greedily assign each point to a centre within ``scale``. Each uncovered point in turn becomes a new centre."""
    centres = np.arange(len(points))
    uncovered = np.ones(len(points), bool)
    while len(candidates := np.flatnonzero(uncovered)[:_BATCH_ROWS]):
        # All earlier points are already covered, and a candidate with no neighbours remains its own centre.
        start = candidates[0]
        is_neighbour = points[candidates] @ points[start:].T >= 1 - scale**2 / 2
        is_neighbour[np.arange(len(candidates)), candidates - start] = False
        for row in np.flatnonzero(is_neighbour.any(axis=1)):
            if uncovered[candidate := candidates[row]]:
                covered = start + np.flatnonzero(is_neighbour[row] & uncovered[start:])
                centres[covered] = candidate
                uncovered[covered] = uncovered[candidate] = False
        uncovered[candidates] = False
    return centres


def find_close_node_pairs(
    left: CoverTree,
    left_points: np.ndarray,
    right: CoverTree,
    right_points: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run a dual-tree traversal, yielding batches of node pairs as ``(left_nodes, right_nodes, is_certain)`` arrays.

    Every pair of points with a cosine similarity of at least ``min_cosine`` is covered by exactly one node pair. Node
    pairs are pruned if their balls are too far apart, and yielded as certain, without descending, if all their points
    match. Uncertain pairs are pairs of leaves for which the bounds are inconclusive.
    """
    max_distance = math.sqrt(2 - 2 * min_cosine)
    # Two balls can contain a match if cosine + (s + t)^2 / 2 >= 1, where s and t are each a radius + max_distance / 2.
    # Augmenting the vectors with three components turns this test into a single matrix product.
    left_padded_radii = left.radius + max_distance / 2
    right_padded_radii = right.radius + max_distance / 2

    def augment_left(nodes: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        s = left_padded_radii[nodes, None]
        return np.hstack(
            [left_points[left.centres(nodes)], s, s**2 / 2, np.ones_like(s)],
            dtype=dtype,
        )

    def augment_right(nodes: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        t = right_padded_radii[nodes, None]
        return np.hstack(
            [right_points[right.centres(nodes)], t, np.ones_like(t), t**2 / 2],
            dtype=dtype,
        )

    # A node with a large radius and few points prunes little and costs an extra step, so large batches expand it first.
    left_sparse, right_sparse = (
        (tree.size <= _SMALL_NODE_POINTS) & (tree.radius > max_distance)
        for tree in (left, right)
    )
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        rows, columns = stack.pop()
        if len(rows) > _BATCH_ROWS:
            rows, columns = left.opened(rows, left_sparse), right.opened(
                columns, right_sparse
            )
            batches = _prune_candidates(
                augment_left(rows, np.float32), augment_right(columns, np.float32)
            )
            stack += [
                (rows[batch_rows], columns[batch_columns])
                for batch_rows, batch_columns in batches
            ]
            continue
        scores = augment_left(rows) @ augment_right(columns).T
        row_idx, column_idx = np.divmod(
            np.flatnonzero(scores >= 1 - _TOLERANCE), len(columns)
        )
        if not len(row_idx):
            continue
        left_nodes = rows[row_idx]
        right_nodes = columns[column_idx]
        outer_bound = left_padded_radii[left_nodes] + right_padded_radii[right_nodes]
        inner_bound = 2 * max_distance - outer_bound
        is_certain = (inner_bound > 0) & (
            scores[row_idx, column_idx] - outer_bound**2 / 2
            >= 1 - inner_bound**2 / 2 + _TOLERANCE
        )
        is_terminal = is_certain | (
            (left.size[left_nodes] == 1) & (right.size[right_nodes] == 1)
        )
        if is_terminal.any():
            yield left_nodes[is_terminal], right_nodes[is_terminal], is_certain[
                is_terminal
            ]

        split_left = ~is_terminal & (left.size[left_nodes] > 1)
        split_right = ~is_terminal & ~split_left
        for node, paired_nodes in _group_by_node(
            left_nodes[split_left], right_nodes[split_left]
        ):
            stack.append((left.children(node), right.children(paired_nodes)))
        for node, paired_nodes in _group_by_node(
            right_nodes[split_right], left_nodes[split_right]
        ):
            stack.append((paired_nodes, right.children(node)))


def _prune_candidates(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a large matrix product into batches, yielding only the row and column indices where a score can reach 1.

    Single precision is sufficient here and halves the cost. For a score near 1, the magnitudes of its terms sum to less
    than 4, which bounds the rounding error. The threshold is lowered by that bound.
    """
    threshold = 1 - 2 * (left.shape[1] + 2) * np.finfo(left.dtype).eps
    for start in range(0, len(left), _BATCH_ROWS):
        is_candidate = left[start : start + _BATCH_ROWS] @ right.T >= threshold
        if len(rows := np.flatnonzero(is_candidate.any(axis=1))):
            yield start + rows, np.flatnonzero(is_candidate[rows].any(axis=0))


def _group_by_node(
    nodes: np.ndarray, paired_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order, offsets = group_keys(nodes)
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        yield nodes[order[start : start + 1]], paired_nodes[order[start:stop]]
