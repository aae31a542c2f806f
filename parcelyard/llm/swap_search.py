"""Bin packing for one pool of items: best-fit decreasing, then local search over underfull bins.

A swap is accepted if it increases the sum of squared bin loads. This shifts load from emptier bins to
fuller ones until some are empty (Fleszar and Hindi, "New heuristics for one-dimensional
bin-packing", 2002).
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin using best-fit decreasing: largest first, into the fullest bin with room."""
    bins = np.empty(len(sizes), np.int64)
    open_bins = []
    num_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if (pos := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(pos)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def improve_packing(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin once no move, 1-for-1 or 2-for-1 swap between underfull bins improves the packing."""
    search = _SwapSearch(sizes, bins, capacity)
    while search.sweep():
        pass
    return search.bins[:-1]


class _SwapSearch:
    """Local search state. An extra zero-size sentinel represents "no item" on either side of a swap."""

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int):
        self.sizes = np.append(sizes, 0)
        self.bins = np.append(bins, 0)
        self.nothing = len(sizes)
        self.fills = np.bincount(self.bins, self.sizes).astype(np.int64)
        self.capacity = capacity

    def sweep(self) -> bool:
        """Exhaust the improving swaps of each underfull bin, emptiest first. Return whether any were made."""
        movable = np.flatnonzero(self.fills[self.bins[:-1]] < self.capacity)
        movable = movable[np.argsort(self.sizes[movable], kind="stable")]
        underfull_bins = np.unique(self.bins[movable])
        changed = False
        for source_bin in underfull_bins[
            np.argsort(self.fills[underfull_bins], kind="stable")
        ]:
            while 0 < self.fills[source_bin] < self.capacity and self._exchange(
                source_bin, movable
            ):
                movable = movable[self.fills[self.bins[movable]] < self.capacity]
                changed = True
        return changed

    def _exchange(self, source_bin: int, movable: np.ndarray) -> bool:
        """Apply the best improving swap of up to two items in ``source_bin`` for up to one in another bin."""
        in_source = self.bins[movable] == source_bin
        if in_source.all():
            return False
        bundles, bundle_sizes = self._bundles(movable[in_source])
        other_items = movable[~in_source]
        candidates = np.concatenate(
            [other_items, np.full(len(other_items), self.nothing)]
        )
        target_bins = np.tile(self.bins[other_items], 2)
        sizes = self.sizes[candidates]
        target_loads = self.fills[target_bins]
        source_load = self.fills[source_bin]
        # The gain is convex in the transferred load, so only the largest and smallest feasible bundles matter.
        largest = (
            np.searchsorted(bundle_sizes, sizes + self.capacity - target_loads, "right")
            - 1
        )
        smallest = np.searchsorted(bundle_sizes, sizes - self.capacity + source_load)
        bundle_indices = np.stack([largest, np.minimum(smallest, largest)])
        load_deltas = bundle_sizes[bundle_indices] - sizes
        gains = (
            load_deltas
            * (target_loads - source_load + load_deltas)
            * (smallest <= largest)
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 0:
            return False
        target_bin = target_bins[best[1]]
        self.bins[bundles[bundle_indices[best]]], self.bins[candidates[best[1]]] = (
            target_bin,
            source_bin,
        )
        self.fills[target_bin] += load_deltas[best]
        self.fills[source_bin] -= load_deltas[best]
        return True

    def _bundles(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given size-sorted items, return one pair per distinct total of up to two items, and the sorted totals."""
        sizes = self.sizes[items]
        items = np.concatenate(
            [[self.nothing] * 2, items[:2], items[2:][sizes[2:] != sizes[:-2]]]
        )
        indices = np.arange(len(items))
        pairs = items[np.argwhere(indices[:, None] < indices)]
        totals, first_indices = np.unique(
            self.sizes[pairs].sum(axis=1), return_index=True
        )
        return pairs[first_indices], totals
