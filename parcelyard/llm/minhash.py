"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from parcelyard.llm.tasks import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    make_struct_array,
)

_UNIVERSE_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct lowercase n-grams of ``width`` words. Shorter text gives one shingle, or none if blank."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's :func:`shingle_set` as sorted 64-bit hashes."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    # Zero-pad each text so that shingles never cross into the next text and short texts still fill one shingle.
    starts = words.offsets + width * np.arange(len(words.offsets))
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)
    padded_hashes[np.arange(len(words.codes)) + width * words.owners] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = _mix_bits(hashes + padded_hashes[offset : offset + len(hashes)])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _distinct(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes ``bands * rows`` MinHash values from two permutations instead of one permutation per value.

    The first permutation randomises the shingle positions. Value k is the minimum over those positions of
    the second permutation, circularly shifted by k. Two sets with Jaccard similarity J share no band
    with a probability of about ``(1 - J ** rows) ** bands``: by default 2 in a million at J = 0.75.
    """

    width: int = 5
    bands: int = 48
    rows: int = 5
    seed: int = 0

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and the second permutation's values indexed by position and shift."""
        rng = np.random.RandomState(self.seed)
        size = 1 << _UNIVERSE_BITS
        num_shifts = self.bands * self.rows
        first_perm = np.arange(size, dtype=np.uint32)
        second_perm = np.arange(size + num_shifts, dtype=np.uint32)
        rng.shuffle(first_perm)
        rng.shuffle(second_perm[:size])
        second_perm[size:] = second_perm[:num_shifts]
        return first_perm, sliding_window_view(second_perm, num_shifts)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        first_perm, shifted_perms = self._permutations
        positions = first_perm[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        min_hashes = np.full(self.bands * self.rows, 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                shifted_perms[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles`` and ``buckets``, which holds one LSH key per signature band."""
        shingle_sets = shingle_hashes(texts, self.width)
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        band_keys = np.tile(
            _mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64)), len(shingle_sets)
        )
        for band_row in signatures.reshape(-1, self.rows).T:
            band_keys = _mix_bits(band_keys + band_row)
        return make_struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
            buckets=to_list_array(
                lengths_to_offsets(np.full(len(shingle_sets), self.bands)),
                band_keys.view(np.int64),
            ),
        )


SKETCH_SCHEMA = "struct<n_shingles: bigint, buckets: array<bigint>>"


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
