"""Tokenize documents and bin-pack them into fixed-capacity sequences, aiming for as few as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are partitioned into pools stratified by length, and each pool is packed
by local search. Underfilled sequences are redistributed across pools and repacked in later passes.
Packing uses only the lengths; the token ids are joined to their placements at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from parcelyard.llm.corpus import (
    doc_id,
    with_row_index,
    valid_utf8_text,
    unused_column_name,
)
from parcelyard.llm.swap_search import best_fit, improve_packing
from parcelyard.llm.tasks import (
    WordCache,
    TokenizedTexts,
    release_memory,
    to_list_array,
    lengths_to_offsets,
    ranges,
    shared,
    slices,
)
from parcelyard.operators.joins import join_lookup
from parcelyard.scratch import keeping_only_result, staged

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")

_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, full boolean"
)
_WORDS_PER_CALL = 500


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of ``capacity`` tokens plus any remainder.

    The result follows :data:`PIECE_SCHEMA`. ``ids`` are little-endian uint32 values, and ``start`` is the
    piece's token offset in its document. The tokenizer adds no special tokens. Null or empty text gives
    one piece containing only ``end_id``. Null and duplicate document ids pass through unchanged.
    """
    encoder = shared(docs.sparkSession, _Encoder(tokenizer_file))
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        partial(_pieces, encoder, capacity, end_id), PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 8192, passes: int = 3
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    Every row is placed exactly once, with contiguous offsets. A length outside 1 to ``capacity`` raises
    ``ValueError``. The result is independent of partitioning, except that rows tied on all three columns may
    swap placements. A task packs about ``pool_pieces`` pieces at a time, over at most ``passes`` passes.
    """
    row_id_col = unused_column_name(pieces, "row")
    pieces = staged(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    lengths = pieces.select(
        col(row_id_col).alias("row"),
        zeroifnull(col("length").cast("bigint")).alias("length"),
        xxhash64(coalesce(doc_id(), row_id_col), "piece").alias("order"),
    )
    placements = _compute_placements(lengths, capacity, pool_pieces, passes).toDF(
        row_id_col, "sequence_id", "offset"
    )
    return join_lookup(pieces, placements, row_id_col, "inner").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus piece ``doc_ids`` and ``offsets`` for attention masking."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


@keeping_only_result
def _compute_placements(
    lengths: DataFrame, capacity: int, pool_pieces: int, passes: int
) -> DataFrame:
    num_pieces, num_invalid = lengths.agg(
        count("*"), count_if(~col("length").between(1, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}.")
    pending = with_row_index(lengths, "length", "order", "row", "turn")
    completed = []
    pool_key, pack_fn = col("turn") + F.hash("length"), _pack_pool
    for pass_number in range(1, passes + 1):
        num_pools = max(math.ceil(num_pieces / pool_pieces), 1)
        # Pools are small in bytes but slow to pack, so partitions must not be coalesced by size.
        num_partitions = max(
            num_pools // 4, lengths.sparkSession.sparkContext.defaultParallelism
        )
        pooled = (
            pending.withColumn("pool", pmod(pool_key, lit(num_pools)))
            .repartition(num_partitions, "pool")
            .groupBy("pool")
        )
        placements = staged(
            pooled.applyInArrow(lambda pool: pack_fn(pool, capacity), _PLACEMENT_SCHEMA)
        )
        if num_pools == 1 or pass_number == passes:
            break
        completed.append(placements.where("full"))
        pending = placements.where(~col("full"))
        num_pieces, pool_key, pack_fn = (
            pending.count(),
            xxhash64("sequence_id", lit(pass_number)),
            _repack_pool,
        )
    return reduce(DataFrame.union, completed, placements).select(
        "row", "sequence_id", "offset"
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("length", "descending"), ("turn", "ascending")])
    return _improve_packing(
        pool,
        pool["pool"].to_numpy() << 32 | best_fit(pool["length"].to_numpy(), capacity),
        capacity,
    )


def _repack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    return _improve_packing(pool, pool["sequence_id"].to_numpy(), capacity)


def _improve_packing(
    pool: pa.Table, sequence_ids: np.ndarray, capacity: int
) -> pa.Table:
    unique_ids, bins = np.unique(sequence_ids, return_inverse=True)
    bins = improve_packing(pool["length"].to_numpy(), bins, capacity)
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    lengths = pool["length"].to_numpy()[order]
    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    return pa.table(
        {
            "row": pool["row"].take(order),
            "length": lengths,
            "sequence_id": unique_ids[bins],
            "offset": lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(bin_loads)[bins],
            "full": bin_loads[bins] == capacity,
        }
    )


def _pieces(
    encoder: Broadcast[_Encoder],
    capacity: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            _tokenize_batch(batch[rows], encoder.value, capacity, end_id)
            for rows in slices(batch["text"])
        )
        release_memory()


def _tokenize_batch(
    docs: pa.RecordBatch, encoder: _Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, doc_offsets[1:], end_id).astype(ID_TYPE, copy=False)
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
        }
    )


class _Encoder:
    """Tokenizer wrapper. If the tokenizer drops whitespace, word encodings are context-independent and are cached."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = self._ids("one") + self._ids("2.") + self._ids("(three")
        drops_whitespace = all(
            self._ids(f"{sep}one{sep}2.{sep * 2}(three{sep}") == per_word_ids
            for sep in " \t\n\v\f\r"
        )
        self._known_words = WordCache(self._encode_words) if drops_whitespace else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._known_words is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), ID_TYPE
            ), lengths_to_offsets([len(ids) for ids in encoded])
        words = TokenizedTexts.of(texts)
        encoded = self._known_words.values(words.distinct).take(words.codes)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy().astype(np.int64)[words.offsets],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, counts = [], []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return to_list_array(lengths_to_offsets(counts), np.array(ids, ID_TYPE))
