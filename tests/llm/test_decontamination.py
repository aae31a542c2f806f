import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit, sequence

from parcelyard.llm.decontamination import drop_contaminated, find_contamination
from parcelyard.llm.queries import benchmark_leaks
from parcelyard.llm.simhash import (
    MASKS,
    block_keys,
    nearby_block_keys,
    with_fingerprint,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, read_table_rows, values

pytestmark = pytest.mark.usefixtures("without_python_tasks")

BENCHMARK_SCHEMA = "item_id bigint, text string"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def count_shingles(words: list[str]) -> Counter:
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    rng = random.Random(9)
    windows = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(width)]
        for width in range(1, 64, 2)
    ]
    expected = [
        to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(word_hash >> bit & 1 for word_hash in window) > len(window)
            )
        )
        for window in (
            [word_hash ^ mask for word_hash, mask in zip(window, MASKS)]
            for window in windows
        )
    ]
    windows_df = make_df(spark, "row_id int, window array<bigint>", enumerate(windows))
    assert values(with_fingerprint(windows_df, "window"), "fingerprint") == expected


def test_fingerprint_codegen_stays_below_jit_method_size_limit(spark, capsys):
    with_fingerprint(
        spark.range(9).select(sequence("id", lit(9)).alias("window")), "window"
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 6000
    )


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng = random.Random(radius)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(2000)
    )
    pairs_df = make_df(
        spark,
        "a bigint, flips bigint",
        [
            (to_signed_int64(rng.getrandbits(64)), to_signed_int64(mask))
            for mask in flip_masks
        ],
    )
    flipped_keys = block_keys(col("a").bitwiseXOR(col("flips")), lit(11))
    assert pairs_df.where(
        ~arrays_overlap(nearby_block_keys(col("a"), lit(11), radius), flipped_keys)
    ).isEmpty()


def test_finds_exact_copies_at_any_length_and_offset(spark):
    rng = random.Random(10)
    items = {
        length: [f"q{length}w{n}" for n in range(length)]
        for length in [*range(1, 80), 400]
    }
    cases = [(length, offset) for length in items for offset in range(13)]
    texts = [
        ", ".join(
            generate_words(rng, offset)
            + items[length]
            + generate_words(rng, offset % 2)
        ).upper()
        for length, offset in cases
    ]
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(length, " ".join(words)) for length, words in items.items()],
    )
    expected = [
        (doc_id, length, 1.0, offset, " ".join(items[length]))
        for doc_id, (length, offset) in enumerate(cases)
    ]
    assert (
        sorted(find_contamination(documents(spark, texts), benchmark_df).collect())
        == expected
    )


def test_scores_edited_copies_by_exact_weighted_jaccard(spark):
    rng = random.Random(11)
    shared_prefix = generate_words(rng, 40)
    items = [generate_words(rng, rng.randint(40, 90)) for _ in range(100)] + [
        shared_prefix + generate_words(rng, 4) for _ in range(100)
    ]
    copies = [list(words) for words in items[:100]] + [
        shared_prefix + list("wxyz"),
        items[0][:15],
    ]
    for words in copies[:100]:
        words[rng.randrange(len(words))] = "changed"
    doc_freq = Counter(shingle for words in items for shingle in count_shingles(words))

    def weighted_jaccard(a: list[str], b: list[str]) -> float:
        intersection_weight, union_weight = (
            sum(
                count * math.log1p(len(items) / doc_freq.get(shingle, 1))
                for shingle, count in shingles.items()
            )
            for shingles in (
                count_shingles(a) & count_shingles(b),
                count_shingles(a) | count_shingles(b),
            )
        )
        return intersection_weight / union_weight

    docs_df = documents(
        spark,
        [
            " ".join(
                generate_words(rng, rng.randint(0, 50))
                + words
                + generate_words(rng, 30)
            )
            for words in copies
        ],
    )
    matches = find_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    ).collect()
    assert all(
        row.similarity
        == pytest.approx(weighted_jaccard(row.passage.split(), items[row.item_id]))
        for row in matches
    )
    similar_pairs = {
        (i, i) for i in range(100) if weighted_jaccard(copies[i], items[i]) >= 0.75
    }
    assert {row[:2] for row in matches} <= similar_pairs
    assert len(matches) >= 0.9 * len(similar_pairs) > 80


@pytest.mark.parametrize("threshold", [0.75, 0.4])
def test_contamination_search_matches_brute_force(spark, threshold):
    # The items and their edited copies are synthetic. Some share a prefix or contain repeated phrases.
    rng = random.Random(12)
    shared_prefix = generate_words(rng, 20)
    items = [generate_words(rng, length) for length in [2, 5, 6, *range(15, 60, 3), 90]]
    items += [shared_prefix + generate_words(rng, 6) for _ in range(3)] + [
        generate_words(rng, 6) * 5,
        generate_words(rng, 40, vocabulary=3),
    ]
    texts = []
    for words in items:
        position = rng.randrange(len(words))
        trim_length = len(words) // 9 + 1
        inserted = words[:position] + ["added"] + words[position:]
        deleted = words[:position] + words[position + 1 :]
        for variant in (
            inserted,
            deleted,
            words[trim_length:],
            words[:-trim_length],
            apply_random_edits(rng, words * 2, 2),
        ):
            texts.append(
                generate_words(rng, rng.choice([0, 1, 7, 30]))
                + variant
                + generate_words(rng, rng.choice([0, 2, 30]))
            )
    doc_freq = Counter(shingle for words in items for shingle in count_shingles(words))

    def sum_idf_weights(shingles: Counter) -> float:
        return sum(
            count * math.log1p(len(items) / doc_freq.get(shingle, 1))
            for shingle, count in shingles.items()
        )

    def score_passages(text: list[str], item: list[str]):
        item_shingles = count_shingles(item)
        for start in range(1 - len(item), len(text)):
            words = text[max(start, 0) : start + len(item)]
            if intersection := count_shingles(words) & item_shingles:
                yield round(
                    sum_idf_weights(intersection)
                    / sum_idf_weights(count_shingles(words) | item_shingles),
                    9,
                ), max(start, 0), " ".join(words)

    best_passages = {
        (doc_id, item_id): max(
            score_passages(text, words), key=lambda passage: passage[0], default=(0,)
        )
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(items)
    }
    expected = [
        (*pair, pytest.approx(passage[0]), *passage[1:])
        for pair, passage in best_passages.items()
        if passage[0] >= threshold
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df, threshold
    ).collect()
    assert len(matches) == len(expected) > 50
    assert sorted(map(tuple, matches)) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_drops_only_contaminated_rows(spark):
    question = "Which made-up river runs through the made-up town of Lomi, and in which direction does it flow?"
    items = [
        (1, question),
        (1, question),
        (None, "哪条河流经洛米镇？"),
        (2, None),
        (3, " ?! "),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, question[:50]),
        (21, "same id"),
        (None, "no id"),
    ]
    contaminated_rows = [
        (21, question),
        (21, question),
        (None, "请问哪条河流经洛米镇呢"),
        (22, "word " * 300_000 + question),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, clean_rows + contaminated_rows)
    )
    result_df = drop_contaminated(
        docs_df, with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, items))
    )
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "some item")]), (["some item"], [])]
)
def test_empty_input_returns_no_matches(spark, texts, items):
    assert (
        find_contamination(
            documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
        ).collect()
        == []
    )


def test_benchmark_leaks_match_substring_search_on_sample_corpus(spark, medium_tables):
    def read_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = read_table_rows(medium_tables, table)
        return {
            row[id_column]: "".join(filter(str.isalnum, row["text"].lower()))
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected_pairs = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert (
        {row[:2] for row in benchmark_leaks(spark, medium_tables).collect()}
        == expected_pairs
        != set()
    )
