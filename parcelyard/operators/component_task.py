"""The partition-local step of connected components, analogous to a map-side combiner."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At the default 10,000 rows per Arrow batch, this holds one million edges in memory at a time.
_BATCHES_PER_CHUNK = 100


def offer_targets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate merge target: the minimum-rank node reachable within a chunk of edges."""
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        endpoints, endpoint_ranks = (
            np.concatenate([chunk[f"{prefix}a"], chunk[f"{prefix}b"]])
            for prefix in ("", "rank_")
        )
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(endpoint_ranks[first_indices])
        nodes = nodes[rank_order]
        ranks = endpoint_ranks[first_indices][rank_order]
        roots = _min_reachable_nodes(
            len(nodes), *np.split(np.argsort(rank_order)[inverse_indices], 2)
        )
        yield pa.record_batch(
            {"node": nodes, "offer": nodes[roots], "rank": ranks[roots]}
        )


def _min_reachable_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to ``num_nodes - 1``, using union-find."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
