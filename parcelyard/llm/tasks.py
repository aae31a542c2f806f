"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
# For tokenizing or shingling, which needs about 25 times the text size in memory.
SMALL_SLICE_BYTES = 1 << 20


def shared[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object and its code using cloudpickle. Each worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of at most ``max_bytes``, not counting each slice's first row."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def places(distinct_words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each distinct word in the much larger ``vocabulary``, or -1 if absent."""
    word_indices = pc.index_in(vocabulary, distinct_words).fill_null(-1).to_numpy()
    hits = np.flatnonzero(word_indices >= 0)
    vocab_indices = np.full(len(distinct_words), -1)
    vocab_indices[word_indices[hits]] = hits
    return vocab_indices


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace: text i is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_nonempty)[tokens.offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent text index of each word occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, word_weights: np.ndarray) -> np.ndarray:
        """Sum the word weights in each text, given one weight per distinct word."""
        return np.bincount(
            self.owners, word_weights[self.codes], len(self.counts)
        ).astype(float)


class WordCache:
    """Cache for expensive per-word values, since most words in a corpus recur. Cleared when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._limit_bytes = limit_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def values(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._limit_bytes:
            self._words, self._values = self._words[:0], self._values[:0]
        indices = places(distinct_words, self._words)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        self._values = pa.concat_arrays(
            [self._values, self._compute(distinct_words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return self._values.take(indices)
