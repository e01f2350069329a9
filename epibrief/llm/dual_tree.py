"""Find the nearest codebook entries for a block of points using dual-tree traversal (Curtin, 2017).

All arithmetic uses integers, so the bounds are exact and the result matches a brute-force search.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 8
_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BoxTree:
    """A balanced k-d tree. Node n has the children 2n + 1 and 2n + 2, and holds `points[starts[n]:][:counts[n]]`.

    Each node caches the bounding box and sum of its points. `origins` maps each point to its original row index.
    """

    points: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def over_points(cls, points: np.ndarray) -> "BoxTree":
        """Build a tree with a small number of points per leaf."""
        return cls._build(
            points,
            np.arange(len(points)),
            max((len(points) // _LEAF_SIZE).bit_length() - 1, 0),
        )

    @classmethod
    def over_entries(cls, entries: np.ndarray) -> "BoxTree":
        """Build a tree with at most one entry per leaf. Entries are deduplicated, keeping the first occurrence."""
        unique_entries, first_indices = np.unique(entries, axis=0, return_index=True)
        return cls._build(
            unique_entries, first_indices, (len(unique_entries) - 1).bit_length()
        )

    @classmethod
    def _build(cls, points: np.ndarray, origins: np.ndarray, depth: int) -> "BoxTree":
        """Build one whole level at a time, splitting each node at the median of its widest dimension."""
        levels = []
        for level in range(depth + 1):
            bounds = np.arange((1 << level) + 1) * len(points) >> level
            starts, counts = bounds[:-1], np.diff(bounds)
            low, high, sums = (
                ufunc.reduceat(points, starts)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            levels.append((starts, counts, low, high, sums))
            if level < depth:
                split_coords = points[
                    np.arange(len(points)),
                    np.repeat((high - low).argmax(axis=1), counts),
                ]
                order = np.lexsort((split_coords, np.repeat(starts, counts)))
                points, origins = points[order], origins[order]
        return cls(points, origins, *map(np.concatenate, zip(*levels, strict=True)))

    @property
    def depth(self) -> int:
        """The level of the leaves, where the root is level 0."""
        return len(self.counts).bit_length() - 1

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices into `points` for the given nodes, concatenated in node order."""
        counts = self.counts[nodes]
        return np.repeat(
            self.starts[nodes] - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())


class Assignment(NamedTuple):
    """Nearest entries for `nodes` assigned as a whole, and for individually assigned points at indices `places`."""

    nodes: np.ndarray
    node_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray


def assign_nearest_centroids(points: BoxTree, entries: BoxTree) -> Assignment:
    """Assign each point to its nearest entry by squared distance, breaking ties by lowest entry index.

    A node pair is pruned if its minimum bounding-box distance exceeds the maximum distance of another pair with the
    same point node. A point node with only one candidate entry left is assigned without further traversal.
    """
    point_nodes = np.zeros(1, int)
    entry_nodes = np.zeros(1, int)
    assignments = []
    for level in range(max(points.depth, entries.depth) + 1):
        if 0 < level <= points.depth:
            point_nodes = _children(point_nodes)
            entry_nodes = np.tile(entry_nodes, 2)
        if 0 < level <= entries.depth:
            point_nodes = np.tile(point_nodes, 2)
            entry_nodes = _children(entry_nodes)
            point_nodes, entry_nodes = _apply_mask(
                entries.counts[entry_nodes] > 0, point_nodes, entry_nodes
            )

        gap_above = points.low[point_nodes] - entries.high[entry_nodes]
        gap_below = entries.low[entry_nodes] - points.high[point_nodes]
        min_dist = _squared_norms(np.maximum(gap_above, gap_below).clip(min=0))
        max_dist = _squared_norms(np.minimum(gap_above, gap_below))
        upper_bounds = np.full(len(points.counts), _MAX_DISTANCE)
        np.minimum.at(upper_bounds, point_nodes, max_dist)
        point_nodes, entry_nodes = _apply_mask(
            min_dist <= upper_bounds[point_nodes], point_nodes, entry_nodes
        )

        is_resolved = (np.bincount(point_nodes)[point_nodes] == 1) & (
            entries.counts[entry_nodes] == 1
        )
        assignments.append(
            _apply_mask(
                is_resolved, point_nodes, entries.origins[entries.starts[entry_nodes]]
            )
        )
        point_nodes, entry_nodes = _apply_mask(~is_resolved, point_nodes, entry_nodes)
    return Assignment(
        *np.concatenate(assignments, axis=1),
        *_assign_leaf_points(points, point_nodes, entries, entries.starts[entry_nodes])
    )


def compute_centroid_totals(
    points: BoxTree, entries: BoxTree, n_entries: int
) -> np.ndarray:
    """Return each entry's point count followed by its vector sum, using cached totals for nodes assigned as a whole."""
    nodes, node_entries, point_indices, point_entries = assign_nearest_centroids(
        points, entries
    )
    totals = np.zeros((n_entries, 1 + points.points.shape[1]), np.int64)
    np.add.at(
        totals,
        node_entries,
        np.column_stack([points.counts[nodes], points.sums[nodes]]),
    )
    np.add.at(
        totals,
        point_entries,
        np.column_stack([np.ones_like(point_indices), points.points[point_indices]]),
    )
    return totals


def nearest_entries(points: BoxTree, entries: BoxTree) -> np.ndarray:
    """Return the index of each point's nearest entry, in the original row order."""
    nodes, node_entries, point_indices, point_entries = assign_nearest_centroids(
        points, entries
    )
    nearest = np.empty(len(points.origins), np.int64)
    nearest[points.origins[points.places(nodes)]] = np.repeat(
        node_entries, points.counts[nodes]
    )
    nearest[points.origins[point_indices]] = point_entries
    return nearest


def _assign_leaf_points(
    points: BoxTree, leaves: np.ndarray, entries: BoxTree, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign each point in an unresolved leaf to the nearest remaining candidate, checked in original entry order."""
    min_distances = np.full(len(points.origins), _MAX_DISTANCE)
    nearest = np.full(len(points.origins), -1)
    for entry in np.argsort(entries.origins):
        point_indices = points.places(leaves[candidates == entry])
        distances = _squared_norms(points.points[point_indices] - entries.points[entry])
        point_indices, distances = _apply_mask(
            distances < min_distances[point_indices], point_indices, distances
        )
        min_distances[point_indices], nearest[point_indices] = (
            distances,
            entries.origins[entry],
        )
    return _apply_mask(nearest >= 0, np.arange(len(nearest)), nearest)


def _children(nodes: np.ndarray) -> np.ndarray:
    return np.concatenate([2 * nodes + 1, 2 * nodes + 2])


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _apply_mask(mask: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(column[mask] for column in columns)
