import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parcelyard.llm.minhash import CirculantMinHash, shingle_hashes
from parcelyard.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from parcelyard.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_equals_sql, to_multiset, make_df


def cluster_by_brute_force(texts: list[str | None]) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(start, stop)]


def test_signature_agreement_approximates_jaccard_similarity():
    texts = pa.array(
        [
            " ".join(make_numbered_words("w", 0, 904)),
            " ".join(make_numbered_words("w", 300, 1204)),
        ]
    )
    minhash = CirculantMinHash(bands=400)
    a, b = map(minhash.signature, shingle_hashes(texts, 5))
    assert np.mean(a == b) == pytest.approx(0.5, abs=0.04)


def test_signature_contains_minimum_for_each_circular_shift():
    size, rng = 1 << 22, np.random.RandomState(0)
    first_perm = rng.permutation(size)
    second_perm = rng.permutation(size)
    # The shingle permuted to the last index wraps around on the first shift.
    indices = np.array([0, 77, first_perm.argmax()], np.uint64)
    expected = [
        second_perm[(first_perm[indices] + shift) % size].min() for shift in range(240)
    ]
    assert CirculantMinHash().signature(indices << np.uint64(42)).tolist() == expected


def test_builds_permutations_without_temporary_copies():
    tracemalloc.start()
    try:
        minhash = CirculantMinHash()
        minhash.signature(np.zeros(1, np.uint64))
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.1 * current_bytes


@pytest.mark.usefixtures("as_if_huge")
def test_groups_match_brute_force_with_skewed_buckets(spark):
    rng = random.Random(6)
    original = generate_words(rng, 90)
    shared_prefix = generate_words(rng, 60)
    edited_copies = [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(150)
    ]
    shared_prefix_docs = [
        shared_prefix + generate_words(rng, rng.randint(6, 40)) for _ in range(150)
    ]
    transitive_chain = [
        make_numbered_words("c", start, start + 100) for start in range(0, 200, 10)
    ]
    threshold_cases = [
        make_numbered_words("t", 0, 104),
        make_numbered_words("t", 0, 79),
        make_numbered_words("u", 0, 104),
        make_numbered_words("u", 0, 78),
    ]
    texts = [
        " ".join(words)
        for words in edited_copies
        + shared_prefix_docs
        + transitive_chain
        + threshold_cases
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "é é İ ǅ ΟΔΟΣ",
        *[texts[0]] * 50,
    ]
    rng.shuffle(texts)
    assert sorted(
        near_duplicate_groups(documents(spark, texts)).collect()
    ) == cluster_by_brute_force(texts)


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = " ".join(make_numbered_words("w", 0, 200_000))
    expected_rows = [
        (1, long_text),
        (3, "twice"),
        (3, "same id"),
        (None, "no id"),
        (5, ""),
        (6, None),
    ]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (3, "twice"),
        (4, "TWICE"),
        (None, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, duplicate_rows + expected_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_match_sql_on_sample_corpus(spark, medium_tables):
    assert_equals_sql(
        near_duplicates(spark, medium_tables), medium_tables, NEAR_DUPLICATES_SQL
    )
