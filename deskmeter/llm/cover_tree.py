"""A cover tree over a block of vectors, with dual-tree traversal for cosine similarity search.

The metric is chord distance between unit vectors: a cosine similarity of c corresponds to a distance of sqrt(2 - 2c).
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

# Bounds are relaxed by more than the maximum rounding error of a chord distance.
DISTANCE_TOLERANCE = 1e-6

# Nodes with at most _BUCKET_SIZE points have those points as direct children. A ball with fewer than _MIN_BALL_SIZE
# points costs more to test than its individual points.
_BUCKET_SIZE = 32
_MIN_BALL_SIZE = 8
_PAIRS_PER_BATCH = 1 << 18
_MIN_GRID_PAIRS = 256

# (left nodes, right nodes, is_cross): compared as a Cartesian product if is_cross is true, otherwise element-wise.
_PairBatch = tuple[np.ndarray, np.ndarray, bool]


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    Node k holds points `start[k]` to `stop[k]`, all within `radius[k]` of the first point, which is its centre. Its
    children are nodes `first_child[k]` to `first_child[k + 1]`. They cover it with balls whose radius is the next lower
    power of two, their centres are separated by more than that radius, and the first child shares the parent's centre.
    Points in a nearly empty ball become direct children. Node 0 is the root, and each leaf is a single point.
    `tags` holds one row of caller-supplied numeric metadata per point.
    """

    points: np.ndarray
    tags: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, tags: np.ndarray) -> CoverTree:
        """Build a tree from one or more finite, non-zero points."""
        vectors = ScaledVectors(points)
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        first_child = []
        for start, stop in spans:
            first_child.append(len(spans))
            members = order[start:stop]
            if len(members) == 1:
                radii.append(0.0)
                continue
            radii.append(
                float(
                    chord_distance(vectors.cosines(members[:1], vectors, members).min())
                )
            )
            assignments = np.arange(len(members))
            if len(members) > _BUCKET_SIZE and radii[-1] > 2 * DISTANCE_TOLERANCE:
                assignments = _greedy_cover(
                    vectors,
                    members,
                    2.0 ** math.floor(math.log2(radii[-1] - DISTANCE_TOLERANCE)),
                )
            order[start:stop] = members[np.argsort(assignments, kind="stable")]
            ends = (
                start + np.cumsum(np.unique(assignments, return_counts=True)[1])
            ).tolist()
            spans.extend(zip([start, *ends], ends))
        start, stop = np.array(spans).T
        return cls(
            points[order],
            tags[order],
            start,
            stop,
            np.array(radii),
            np.array([*first_child, len(spans)]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialize a tree produced by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree so that it can be sent to other tasks."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @cached_property
    def directions(self) -> ScaledVectors:
        """The points, scaled for computing cosine similarity."""
        return ScaledVectors(self.points)

    def outline(self, radius: float) -> CoverTree:
        """Return the tree truncated at its largest nodes within `radius`, tagging each with its start and stop."""
        child_counts = np.diff(self.first_child)
        is_terminal = self.radius <= radius
        levels = []
        frontier = np.array([0])
        while len(frontier):
            levels.append(frontier)
            frontier = self._children(frontier[~is_terminal[frontier]])
        nodes = np.concatenate(levels)
        leaves = nodes[is_terminal[nodes]]
        starts = np.sort(self.start[leaves])
        stops = np.sort(self.stop[leaves])
        return CoverTree(
            self.points[starts],
            np.column_stack([starts, stops]),
            np.searchsorted(starts, self.start[nodes]),
            np.searchsorted(starts, self.stop[nodes]),
            self.radius[nodes],
            1
            + np.cumulative_sum(
                child_counts[nodes] * ~is_terminal[nodes], include_initial=True
            ),
        )

    def links(self, other: CoverTree, threshold: float) -> np.ndarray:
        """Return a boolean matrix marking the point pairs of this tree and `other` with cosine similarity >= `threshold`.

        A node pair is pruned if its balls are entirely out of range of each other, and accepted in bulk if they are
        entirely within range. Otherwise the larger node is expanded into its children. Leaves of an `outline` are
        treated as linked if any part of their balls is within range.
        """
        max_distance = chord_distance(threshold)
        adjacency = np.zeros((len(self.points), len(other.points)), bool)
        stack = [(np.array([0]), np.array([0]), False)]
        while stack:
            left, right, is_cross = stack.pop()
            if (
                len(left) > 1
                and len(left) * (len(right) if is_cross else self.points.shape[1])
                > _PAIRS_PER_BATCH
            ):
                partners = [right] * 2 if is_cross else np.array_split(right, 2)
                stack.extend(zip(np.array_split(left, 2), partners, [is_cross] * 2))
                continue
            if is_cross:
                cosines = self.directions.cosines(
                    self.start[left], other.directions, other.start[right]
                )
                left = left[:, None]
            else:
                cosines = self.directions.paired_cosines(
                    self.start[left], other.directions, other.start[right]
                )
            prune_distance = (
                max_distance
                + DISTANCE_TOLERANCE
                + self._radii(left)
                + other._radii(right)
            )
            in_range = np.unravel_index(
                np.flatnonzero(cosines >= 1 - prune_distance * prune_distance / 2),
                cosines.shape,
            )
            left, right, cosines = (
                values[in_range] for values in np.broadcast_arrays(left, right, cosines)
            )

            left_is_leaf = self._is_leaf(left)
            right_is_leaf = other._is_leaf(right)
            both_leaves = left_is_leaf & right_is_leaf
            radius_sums = self.radius[left] + other.radius[right]
            is_linked = both_leaves & ((cosines >= threshold) | (radius_sums > 0))
            adjacency[self.start[left[is_linked]], other.start[right[is_linked]]] = True
            fully_in_range = ~both_leaves & (
                chord_distance(cosines) + radius_sums
                < max_distance - DISTANCE_TOLERANCE
            )
            for left_node, right_node in zip(
                left[fully_in_range], right[fully_in_range]
            ):
                adjacency[
                    self.start[left_node] : self.stop[left_node],
                    other.start[right_node] : other.stop[right_node],
                ] = True

            undecided = ~both_leaves & ~fully_in_range
            expand_left = (
                undecided & ~left_is_leaf & (self.radius[left] >= other.radius[right])
            )
            expand_right = undecided & ~expand_left
            stack.extend(
                self._children_with_partners(left[expand_left], right[expand_left])
            )
            for children, partners, is_cross in other._children_with_partners(
                right[expand_right], left[expand_right]
            ):
                stack.append((partners, children, is_cross))
        return adjacency

    def _is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.stop[nodes] - self.start[nodes] == 1

    def _radii(self, nodes: np.ndarray) -> np.ndarray | float:
        """Return the node radii, or scalar 0.0 if all are zero, which avoids a matrix of bounds when comparing leaves."""
        radii = self.radius[nodes]
        return radii if radii.any() else 0.0

    def _children_with_partners(
        self, nodes: np.ndarray, partners: np.ndarray
    ) -> Iterator[_PairBatch]:
        """Yield (child, partner) batches: Cartesian for nodes with many pairs, and one element-wise batch for the rest."""
        child_counts = np.diff(self.first_child)
        has_many_pairs = (
            np.bincount(nodes, minlength=len(child_counts)) * child_counts
            >= _MIN_GRID_PAIRS
        )
        for node in np.flatnonzero(has_many_pairs):
            children = np.arange(self.first_child[node], self.first_child[node + 1])
            for leaf_flag in np.unique(is_leaf := self._is_leaf(children)):
                yield children[is_leaf == leaf_flag], partners[nodes == node], True
        nodes, partners = (
            nodes[~has_many_pairs[nodes]],
            partners[~has_many_pairs[nodes]],
        )
        if len(nodes):
            yield self._children(nodes), np.repeat(partners, child_counts[nodes]), False

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        counts = self.first_child[nodes + 1] - self.first_child[nodes]
        return np.repeat(
            self.first_child[nodes + 1] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())


class ScaledVectors:
    """Float64 vectors, each scaled by a power of two, which is exact and prevents norm overflow and underflow."""

    def __init__(self, points: np.ndarray):
        _, exponents = np.frexp(np.abs(points).max(axis=1, keepdims=True))
        self._vectors = np.ldexp(points.astype(np.float64), -exponents)
        self._norms = np.linalg.norm(self._vectors, axis=1)

    def cosines(
        self,
        indices: np.ndarray | slice,
        other: ScaledVectors,
        other_indices: np.ndarray | slice,
    ) -> np.ndarray:
        """Return the cosine similarity matrix between the selected vectors of `self` and `other`."""
        dot_products = self._vectors[indices] @ other._vectors[other_indices].T
        return np.divide(
            dot_products,
            self._norms[indices][:, None] * other._norms[other_indices],
            out=dot_products,
        )

    def paired_cosines(
        self, indices: np.ndarray, other: ScaledVectors, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the row-wise cosine similarities between the selected vectors of `self` and `other`."""
        dot_products = np.einsum(
            "ij,ij->i", self._vectors[indices], other._vectors[other_indices]
        )
        return dot_products / (self._norms[indices] * other._norms[other_indices])


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _greedy_cover(
    vectors: ScaledVectors, members: np.ndarray, radius: float
) -> np.ndarray:
    """Greedily cover `members` with balls centred on a subset of them. Return the index of each member's centre."""
    assignments = np.full(len(members), -1)
    while len(uncovered := np.flatnonzero(assignments < 0)):
        candidates = uncovered[: max(1, _PAIRS_PER_BATCH // len(uncovered))]
        coverage = (
            vectors.cosines(members[candidates], vectors, members[uncovered])
            >= 1 - radius * radius / 2
        )
        for centre, is_covered in zip(candidates, coverage):
            if assignments[centre] < 0:
                neighbours = uncovered[is_covered]
                assignments[neighbours[assignments[neighbours] < 0]] = assignments[
                    centre
                ] = centre
    return np.where(
        np.bincount(assignments)[assignments] < _MIN_BALL_SIZE,
        np.arange(len(members)),
        assignments,
    )
