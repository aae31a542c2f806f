import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelyard.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from parcelyard.llm.queries import PACKING_TOKENIZER, packed_pieces
from parcelyard.llm.swap_search import best_fit, improve_packing
from parcelyard.llm.vocabulary import tokenizer_file
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, read_table_rows

LENGTH_SCHEMA = "doc_id bigint, piece int, length bigint"


def expected_pieces(rows, tokenizer_name: str, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_count_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total_length <= capacity
    return len(sequences)


def test_swap_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([8, 8, 6, 6, 6, 6])
    initial_bins = best_fit(sizes, 20)
    assert (
        len(set(initial_bins)),
        len(set(improve_packing(sizes, initial_bins, 20))),
    ) == (3, 2)


@pytest.mark.parametrize("seed", range(20))
def test_swap_search_converges_to_local_optimum(seed):
    sizes = np.random.default_rng(seed).integers(10, 60, 60)
    bins = improve_packing(sizes, np.arange(60), 100)
    assert np.bincount(bins, sizes).max() <= 100
    underfull_bins = [
        item_sizes
        for bin_id in set(bins)
        if sum(item_sizes := sizes[bins == bin_id].tolist()) < 100
    ]
    for a, b in permutations(underfull_bins, 2):
        for delta in (
            sum(outgoing) - incoming
            for outgoing in combinations([0, 0, *a], 2)
            for incoming in [0, *b]
        ):
            new_loads = sum(a) - delta, sum(b) + delta
            assert (
                max(new_loads) > 100
                or new_loads[0] ** 2 + new_loads[1] ** 2 <= sum(a) ** 2 + sum(b) ** 2
            )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_token_ids(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * num_words for num_words in (62, 63, 64, 127)),
        "Some more, words. " * 10_000,
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "no id")]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(docs_df, tokenizer_file(name), 64, 1)
        ),
        64,
    )
    pieces = packed_df.collect()
    assert to_multiset(row[:5] for row in pieces) == to_multiset(
        expected_pieces(rows, name, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(pieces, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert_conflicting_columns_preserved(packed_df)


@pytest.mark.usefixtures("as_if_huge")
def test_multi_pass_packing_is_near_optimal_with_small_pools(spark):
    rng = random.Random(8)
    rows = [
        (doc_id, 0, 70 if doc_id % 3 == 0 else int(1000 ** rng.random()))
        for doc_id in range(3000)
    ]
    pieces_df = make_df(spark, LENGTH_SCHEMA, rows)
    packed_df = pack_pieces(pieces_df, 1000, pool_pieces=100)
    assert to_multiset(packed_df.select(pieces_df.columns)) == to_multiset(rows)
    assert (
        validate_and_count_sequences(packed_df.collect(), 1000)
        <= math.ceil(sum(row[2] for row in rows) / 1000) + 2
    )
    assert to_multiset(
        pack_pieces(pieces_df.repartition(5), 1000, pool_pieces=100)
    ) == to_multiset(packed_df)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(spark, LENGTH_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]), 10
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 8, 1
            ),
            8,
        ).collect()
        == []
    )


def test_packed_pieces_match_reference_on_sample_corpus(spark, small_tables):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(texts, PACKING_TOKENIZER, 4096)
    ]
    rows = packed_pieces(spark, small_tables).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert validate_and_count_sequences(rows, 4096) == math.ceil(
        sum(row.length for row in rows) / 4096
    )
