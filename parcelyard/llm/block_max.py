"""Exact top-k search over sparse vectors with a block-max inverted index.

Vectors are grouped into blocks, and the index stores each term's maximum weight per block. This gives
an upper bound on the scores in a block, so a search scans blocks in descending order of bound and stops
when no remaining bound reaches the k-th best score (Ding and Suel, "Faster top-k document retrieval
using block-max indexes", 2011; Mallia, Suel and Tonellotto, "Block-max pruning", 2024).
"""

from __future__ import annotations

import numpy as np

from parcelyard.llm.tasks import ranges

# Round scores to this many decimals so that floating-point summation order does not break ties.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index of postings, where ``vector_ids[i]`` has positive weight ``weights[i]`` for ``terms[i]``."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ):
        term_order = np.lexsort((vector_ids, terms))
        self._names, vector_ids = np.unique(vector_ids[term_order], return_inverse=True)
        self._weights = weights[term_order]
        terms = terms[term_order]
        self._block_size = block_size
        blocks, self._slots = np.divmod(vector_ids, block_size)
        # A run is one term's postings within one block.
        self._starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._lengths = np.diff(self._starts, append=len(terms))
        self._terms, self._blocks = terms[self._starts], blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top k vectors by positive dot product, breaking ties by lowest ID."""
        left, right = (
            np.searchsorted(self._terms, terms, side) for side in ("left", "right")
        )
        runs = ranges(left, right - left)
        query_weights = np.repeat(weights, right - left)
        blocks, run_blocks = np.unique(self._blocks[runs], return_inverse=True)
        bounds = np.bincount(run_blocks, self._maxima[runs] * query_weights).round(
            _DECIMALS
        )
        scan_order = np.argsort(-bounds, kind="stable")
        blocks = blocks[scan_order]
        bounds = bounds[scan_order]
        run_ranks = np.argsort(scan_order)[run_blocks]

        candidates = np.empty(0, np.int64)
        scores = np.empty(0)
        n_scanned = 0
        while n_scanned < len(blocks) and (
            len(candidates) < k or bounds[n_scanned] >= scores[-1]
        ):
            in_batch = (run_ranks >= n_scanned) & (run_ranks < 2 * n_scanned + 4)
            lengths = self._lengths[runs[in_batch]]
            postings = ranges(self._starts[runs[in_batch]], lengths)
            bins = (
                np.repeat(run_ranks[in_batch] - n_scanned, lengths) * self._block_size
                + self._slots[postings]
            )
            dot_products = np.bincount(
                bins,
                self._weights[postings] * np.repeat(query_weights[in_batch], lengths),
            )
            hits = np.flatnonzero(dot_products)
            block_offsets, slots = np.divmod(hits, self._block_size)
            candidates = np.concatenate(
                [
                    candidates,
                    blocks[n_scanned + block_offsets] * self._block_size + slots,
                ]
            )
            scores = np.concatenate([scores, dot_products[hits].round(_DECIMALS)])
            top_k = np.lexsort((candidates, -scores))[:k]
            candidates = candidates[top_k]
            scores = scores[top_k]
            n_scanned = 2 * n_scanned + 4
        return self._names[candidates], scores
