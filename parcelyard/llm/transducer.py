"""Byte-pair encoding as a deterministic transducer whose transitions emit token counts.

A state is the *pending* text: the input since the last final token boundary, meaning one that further
input cannot move. In BPE, the tokens up to any boundary equal the tokenization of that prefix alone.
A boundary is therefore final if it is shared by every prefix that could be followed by a still
incomplete token. Each transition emits the number of tokens that become final.

A real vocabulary has far too many states to enumerate, and a corpus reaches few of them. As in lazy
DFA regex engines, each transition is compiled on first use.

Texts are split into chunks that are processed in parallel. Each chunk yields a map from its possible
entry states to its exit state and emitted token count, and a scan composes these maps
(Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, count, pairwise
from math import inf
from typing import NamedTuple

import numpy as np

from parcelyard.llm.tasks import lengths_to_offsets

# The transducer converges quickly from any start state, so this many trailing characters predict the end state.
LOOKBACK = 24

_START_STATE = 0
_PADDING = 0x110000
_LOW_32_MASK = (1 << 32) - 1
_TABLE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Outcome(NamedTuple):
    """Result of a run from ``entry``: emitted token count, pending text, and its token count if input ends."""

    entry: str
    emitted: int
    pending: str
    closing: int


class Transducer:
    """BPE transducer for the given merge scores. Out-of-vocabulary characters count one token per UTF-8 byte.

    A cache exceeding ``max_transitions`` is cleared on the next run, bounding memory without affecting counts.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        chunk: int = 256,
        max_transitions: int = 600_000,
    ):
        self._scores = scores
        self._chunk = chunk
        self._max_transitions = max_transitions
        self._unfinished = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._forget()

    def run(
        self, texts: Sequence[str], start_states: Sequence[Sequence[str]] | None = None
    ) -> list[Outcome]:
        """Run each text from each of its ``start_states``, given as pending text (empty by default)."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        chunk_offsets = lengths_to_offsets(
            [len(text) // self._chunk + 1 for text in texts]
        )
        code_points = np.full(chunk_offsets[-1] * self._chunk, _PADDING, np.int32)
        for text, offset in zip(texts, (chunk_offsets * self._chunk).tolist()):
            code_points[offset : offset + len(text)] = np.frombuffer(
                text.encode("utf-32-le"), np.int32
            )
        starts = [
            (chunk_id, entry)
            for chunk_id, text_states in zip(
                chunk_offsets, start_states or [[""]] * len(texts)
            )
            for entry in text_states
        ]
        start_entries = np.array(
            [chunk_id << 32 | self._state(entry) for chunk_id, entry in starts],
            np.int64,
        )
        entries, exits, emitted, has_next = self._state_maps(
            code_points.reshape(-1, self._chunk), chunk_offsets, start_entries
        )

        # Pointer jumping: after n steps, each entry holds the composed maps of 2 ** n chunks starting at its own.
        successors = np.where(
            has_next, np.searchsorted(entries, _next_entries(entries, exits)), -1
        )
        while len(active := np.flatnonzero(successors >= 0)):
            next_indices = successors[active]
            emitted[active] += emitted[next_indices]
            exits[active], successors[active] = (
                exits[next_indices],
                successors[next_indices],
            )
        start_indices = np.searchsorted(entries, start_entries)
        end_states = (self._states[state] for state in exits[start_indices].tolist())
        return [
            Outcome(
                entry, num_tokens, pending, self._tokens(pending, lengths, len(pending))
            )
            for (_, entry), num_tokens, (pending, lengths) in zip(
                starts, emitted[start_indices].tolist(), end_states
            )
        ]

    def _state_maps(
        self, chunks: np.ndarray, chunk_offsets: np.ndarray, start_entries: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Return sorted ``chunk << 32 | state`` entries with their exit states, token counts and has-next flags.

        Entry states are predicted from the end of the previous chunk. Exit states missing from the next
        chunk's map are added until none remain, so a misprediction costs time but not correctness.
        """
        text_ids = np.append(
            np.repeat(np.arange(len(chunk_offsets) - 1), np.diff(chunk_offsets)), -1
        )
        continuation_ids = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1

        def predict_entries(chunk_ids: np.ndarray, lookback: int) -> np.ndarray:
            return (
                chunk_ids << 32
                | self._read(
                    np.full(len(chunk_ids), _START_STATE),
                    chunks[chunk_ids - 1, -lookback:],
                )[0]
            )

        frontier = np.concatenate(
            [start_entries, predict_entries(continuation_ids, LOOKBACK)]
        )
        maps, visited = [], set()
        for attempt in count():
            visited.update(frontier.tolist())
            chunk_ids = frontier >> 32
            exits, emitted = self._read(frontier & _LOW_32_MASK, chunks[chunk_ids])
            has_next = text_ids[chunk_ids] == text_ids[chunk_ids + 1]
            maps.append((frontier, exits, emitted, has_next))
            missing = set(_next_entries(frontier, exits)[has_next].tolist()) - visited
            if not missing:
                break
            if attempt == 2:
                # In a long repeating pattern the state depends on the start offset, so try every alignment.
                unresolved = continuation_ids[
                    np.isin(
                        text_ids[continuation_ids],
                        text_ids[np.array(list(missing)) >> 32],
                    )
                ]
                for lookback in range(LOOKBACK + 1, 2 * LOOKBACK):
                    missing.update(predict_entries(unresolved, lookback).tolist())
            frontier = np.array(list(missing - visited))
        columns = [np.concatenate(column) for column in zip(*maps)]
        return [column[np.argsort(columns[0])] for column in columns]

    def _read(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their entry states. Return exit states and emitted token counts."""
        emitted = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = states << 32 | code_points
            cached = self._table.take(_slots(keys), axis=0)
            transitions = cached[:, 1]
            if len(misses := np.flatnonzero(cached[:, 0] != keys)):
                missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
                resolved = np.array(
                    [
                        self._transitions.get(key) or self._compile(key)
                        for key in missing_keys.tolist()
                    ]
                )
                self._table[_slots(missing_keys)] = np.column_stack(
                    [missing_keys, resolved]
                )
                transitions[misses] = resolved[inverse]
            states = transitions >> 32
            emitted += transitions
        return states, emitted & _LOW_32_MASK

    def _compile(self, key: int) -> int:
        """Compile the transition for ``state << 32 | code_point``, packed as ``next_state << 32 | token count``."""
        state, code_point = key >> 32, key & _LOW_32_MASK
        if code_point == _PADDING:
            return state << 32
        # lengths[i] is the length of the last token of text[:i + 1].
        text, lengths = self._states[state]
        text += chr(code_point)
        lengths += bytes([len(self._merged(text)[-1])])
        boundaries = {
            end for end in range(len(text) + 1) if text[end:] in self._unfinished
        }
        while len(boundaries) > 1:
            last = max(boundaries)
            boundaries = boundaries - {last} | {last - lengths[last - 1]}
        (final_boundary,) = boundaries
        next_state = self._state(text[final_boundary:], lengths[final_boundary:])
        self._transitions[key] = next_state << 32 | self._tokens(
            text, lengths, final_boundary
        )
        return self._transitions[key]

    def _state(self, pending: str, lengths: bytes = b"") -> int:
        if pending not in self._numbers:
            lengths = lengths or bytes(
                len(self._merged(prefix)[-1]) for prefix in accumulate(pending)
            )
            self._numbers[pending] = len(self._states)
            self._states.append((pending, lengths))
        return self._numbers[pending]

    def _merged(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no merges remain."""
        pieces = list(text)
        while True:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(pieces)
            ]
            if (best_score := max(scores, default=-inf)) == -inf:
                return pieces
            pos = scores.index(best_score)
            pieces[pos] += pieces.pop(pos + 1)

    def _tokens(self, text: str, lengths: bytes, end: int) -> int:
        num_tokens = 0
        while end:
            piece = text[end - lengths[end - 1] : end]
            num_tokens += 1 if piece in self._scores else len(piece.encode())
            end -= len(piece)
        return num_tokens

    def _forget(self) -> None:
        self._states, self._numbers = [("", b"")], {"": _START_STATE}
        self._transitions: dict[int, int] = {}
        # Direct-mapped cache of recent transitions, indexed by key hash for vectorised NumPy lookups.
        self._table = np.full((1 << _TABLE_BITS, 2), -1)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _TABLE_BITS)
    ).view(np.int64)


def _next_entries(entries: np.ndarray, exits: np.ndarray) -> np.ndarray:
    return (entries >> 32) + 1 << 32 | exits
