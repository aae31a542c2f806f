"""Subword segmentation lattices, marginalized with the forward-backward algorithm in log space."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelyard.llm.tasks import lengths_to_offsets


class PieceTrie:
    """Vectorized trie that matches pieces at every position in a batch of words, one byte per level."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        parents, self._levels = {b"": 0}, []
        for length in range(1, max(map(len, pieces)) + 1):
            prefixes = sorted(
                {piece[:length] for piece in pieces if len(piece) >= length}
            )
            keys = np.array(
                [parents[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
            )
            self._levels.append(
                (keys, np.array([piece_to_id.get(prefix, -1) for prefix in prefixes]))
            )
            parents = {prefix: node for node, prefix in enumerate(prefixes)}

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Return the start, length and ID of each matching piece that fits in ``remaining_bytes[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        level_matches = []
        for length, (keys, piece_ids) in enumerate(self._levels, 1):
            fits = remaining_bytes[starts] >= length
            starts = starts[fits]
            lookup_keys = nodes[fits] * 256 + data[starts + length - 1]
            nodes = (
                pc.index_in(lookup_keys, pa.array(keys))
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            is_terminal = piece_ids[nodes] >= 0
            level_matches.append(
                (
                    starts[is_terminal],
                    np.full(is_terminal.sum(), length),
                    piece_ids[nodes[is_terminal]],
                )
            )
        return map(np.concatenate, zip(*level_matches))


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space. Nodes are byte boundaries."""

    def __init__(self, trie: PieceTrie, log_weights: np.ndarray, words: pa.Array):
        prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
        lengths = pc.binary_length(prefixed_words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_ids = np.repeat(np.arange(len(words)), lengths)
        positions = np.arange(offsets[-1]) - offsets[word_ids]
        data = np.frombuffer(prefixed_words.buffers()[2] or b"", np.uint8, offsets[-1])
        starts, piece_lengths, piece_ids = trie.matches(
            data, lengths[word_ids] - positions
        )
        # Edges that start at the same position within their words are processed in one step.
        order = np.argsort(
            positions[starts].astype(np.min_scalar_type(positions.max(initial=0))),
            kind="stable",
        )
        self._steps = lengths_to_offsets(np.bincount(positions[starts]))
        self._sources = (starts + word_ids[starts])[order]
        self._targets = self._sources + piece_lengths[order]
        self._pieces = piece_ids[order]
        self._piece_count = len(log_weights)
        self._weights = log_weights[self._pieces]
        self._nodes = lengths_to_offsets(lengths + 1)
        self._first, self._last = self._nodes[:-1], self._nodes[1:] - 1

    def log_marginals(self) -> np.ndarray:
        """Return the log of the total weight of all segmentations of each word."""
        return self._forward()[self._last]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given how often each word occurs."""
        log_alpha = self._forward()
        steps = (step[::-1] for step in pairwise(self._steps[::-1]))
        log_beta = self._sweep(self._last, self._targets, self._sources, steps)
        log_scale = np.repeat(
            np.log(word_counts) - log_alpha[self._last], np.diff(self._nodes)
        )
        edge_counts = np.exp(
            (log_alpha + log_scale)[self._sources]
            + self._weights
            + log_beta[self._targets]
        )
        return np.bincount(self._pieces, edge_counts, self._piece_count)

    def _forward(self) -> np.ndarray:
        return self._sweep(
            self._first, self._sources, self._targets, pairwise(self._steps)
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterable,
    ) -> np.ndarray:
        log_totals = np.full(self._nodes[-1], -np.inf)
        log_totals[start_nodes] = 0
        for start, end in steps:
            np.logaddexp.at(
                log_totals,
                targets[start:end],
                log_totals[sources[start:end]] + self._weights[start:end],
            )
        return log_totals
