"""A kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from parcelyard.llm.tasks import lengths_to_offsets, ranges


class KdPartitioner:
    """Partitions space into ``2 ** depth`` boxes by splitting at the median of the highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.lows, self.highs = (
            np.full((1, points.shape[1]), bound) for bound in (-np.inf, np.inf)
        )
        groups = [points]
        for _ in range(depth):
            axes = np.array(
                [group.var(axis=0).argmax() if len(group) else 0 for group in groups]
            )
            medians = np.array(
                [
                    np.median(group[:, axis]) if len(group) else 0.0
                    for group, axis in zip(groups, axes)
                ]
            )
            self._levels.append((axes, medians))
            left_children = 2 * np.arange(len(groups))
            self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
                2, axis=0
            )
            self.highs[left_children, axes] = np.minimum(
                self.highs[left_children, axes], medians
            )
            self.lows[left_children + 1, axes] = np.maximum(
                self.lows[left_children + 1, axes], medians
            )
            groups = [
                group[(group[:, axis] > median) == is_right]
                for group, axis, median in zip(groups, axes, medians)
                for is_right in (False, True)
            ]

    def boxes_of(self, points: np.ndarray) -> np.ndarray:
        box_ids = np.zeros(len(points), np.int64)
        for axes, medians in self._levels:
            box_ids = 2 * box_ids + (
                points[np.arange(len(points)), axes[box_ids]] > medians[box_ids]
            )
        return box_ids

    def distances(self, query: np.ndarray) -> np.ndarray:
        """Return the minimum Euclidean distance from the query to each box."""
        return l2_norms(
            np.maximum(np.maximum(self.lows - query, query - self.highs), 0)
        )


class KdTree:
    def __init__(self, points: np.ndarray, leaf_points: int = 64):
        self._splits = KdPartitioner(
            points, (len(points) // (2 * leaf_points)).bit_length()
        )
        leaf_ids = self._splits.boxes_of(points)
        self._numbers = np.argsort(leaf_ids, kind="stable")
        self._points = points[self._numbers]
        self._sizes = np.bincount(leaf_ids, minlength=len(self._splits.lows))
        self._starts = lengths_to_offsets(self._sizes)

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and distances, in ascending order of distance.

        Leaves are visited nearest first, and a point is yielded once no unvisited leaf can contain a closer
        one (Hjaltason and Samet, "Distance browsing in spatial databases", 1999).
        """
        bounds = self._splits.distances(query)
        leaf_order = np.argsort(bounds)
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited = 0
        while n_visited < len(leaf_order):
            leaf_batch = leaf_order[n_visited : 4 * n_visited + 4]
            n_visited = 4 * n_visited + 4
            positions = ranges(self._starts[leaf_batch], self._sizes[leaf_batch])
            pending = np.concatenate([pending, self._numbers[positions]])
            distances = np.concatenate(
                [distances, l2_norms(self._points[positions] - query)]
            )
            is_ready = distances <= (
                bounds[leaf_order[n_visited]] if n_visited < len(leaf_order) else np.inf
            )
            order = np.argsort(distances[is_ready])
            yield pending[is_ready][order], distances[is_ready][order]
            pending = pending[~is_ready]
            distances = distances[~is_ready]


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
