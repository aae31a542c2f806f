import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from parcelyard.llm.block_max import BlockMaxIndex
from parcelyard.llm.queries import toxicity_model, toxicity_scores
from parcelyard.llm.toxicity import fit_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows, values

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for real insults.
INSULTS = ["grumph", "snarlok", "blarg", "fnord", "wretchling"]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate a corpus in which every fifth text is toxic."""
    rng = random.Random(1)
    insults = (
        rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else [] for doc_id in range(600)
    )
    return [
        " ".join(generate_words(rng, rng.randint(5, 200)) + words) for words in insults
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    # Flip the held-out labels to expose any leakage into training.
    labels = [
        (doc_id, int((doc_id % 5 == 0) != held_out(doc_id)))
        for doc_id in range(len(texts))
    ]
    labels += [(None, 1), (1, None), (10**9, 1), labels[0]]
    return toxicity_model(documents(spark, texts), make_df(spark, LABEL_SCHEMA, labels))


@pytest.mark.parametrize("k", [1, 7, 500])
def test_index_top_k_matches_full_scan(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1) / 4
    index = BlockMaxIndex(*np.nonzero(dense), dense[dense > 0], block_size=8)
    for _ in range(200):
        terms = np.unique(rng.integers(0, 30, 4))
        weights = rng.integers(1, 3, len(terms)) / 2
        dot_products = dense[:, terms] @ weights
        expected = sorted(
            np.flatnonzero(dot_products), key=lambda vector_id: -dot_products[vector_id]
        )[:k]
        actual, scores = index.nearest(terms, weights, k)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_held_out_predictions_are_correct_and_calibrated(spark, texts, model):
    rows = [
        row
        for row in model.score(documents(spark, texts)).collect()
        if held_out(row.doc_id)
    ]
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in rows)
    assert sum(row.score for row in rows) == pytest.approx(
        sum(row.doc_id % 5 == 0 for row in rows), rel=0.1
    )
    assert not any(map(held_out, model.example_ids))


def test_neighbours_match_exact_cosine_similarity(spark, texts, model):
    vocabulary = set(model.vocabulary.drop_null().to_pylist())
    doc_tokens = [re.findall(r"\w+", text) for text in texts]
    doc_terms = (
        [*tokens, *(f"{token[:5]}*" for token in tokens if len(token) > 5)]
        for tokens in doc_tokens
    )
    term_counts = [
        Counter(term for term in terms if term in vocabulary) for terms in doc_terms
    ]
    doc_freq = Counter(term for counts in term_counts for term in counts)

    def compute_normalized_tfidf(counts: Counter) -> dict[str, float]:
        idf = {
            term: 1 + math.log((1 + len(texts)) / (1 + doc_freq[term]))
            for term in counts
        }
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = [compute_normalized_tfidf(counts) for counts in term_counts]
    for row in model.score(documents(spark, texts)).collect():
        cosines = {
            example: round(
                sum(
                    w * vectors[example].get(term, 0)
                    for term, w in vectors[row.doc_id].items()
                ),
                12,
            )
            for example in model.example_ids.tolist()
        }
        nearest = sorted(
            (example for example in cosines if cosines[example]),
            key=lambda e: (-cosines[e], e),
        )[:15]
        assert [(n.example, n.similarity) for n in row.neighbours] == [
            (e, pytest.approx(cosines[e])) for e in nearest
        ]
        assert set(row.terms) == set(term_counts[row.doc_id])


def test_edge_case_rows_are_scored_without_shuffle(spark, model):
    long_toxic_text = "kalo " * 1_000_000 + "“GRUMPH”, blarg!"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fnord blarg"),
        (77, long_toxic_text),
        (77, "mild"),
        (77, "mild"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumn("SCORE", lit("replaced"))
    scored_df = model.score(docs_df)
    assert [row.score >= 0.5 for row in scored_df.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True, True, False, False]
    assert "Exchange" not in get_executed_plan(scored_df)
    non_toxic_df = model.drop_toxic(docs_df)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        docs_df.columns,
        len(rows) - 2,
    )
    assert_conflicting_columns_preserved(non_toxic_df)


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_vocabulary(spark, texts):
    near_duplicates = [
        " ".join(["blarg fnord", *(f"rare{word}" for word in range(80)), str(n)])
        for n in range(200)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= len(texts)))
        for doc_id in range(len(texts) + 200)
    ]
    model = fit_toxicity(
        documents(spark, texts + near_duplicates),
        make_df(spark, LABEL_SCHEMA, labels),
        max_examples=500,
    )
    assert len(model.example_ids) <= 500
    assert set(model.vocabulary.drop_null().to_pylist()) == {
        *INSULTS,
        "grump*",
        "snarl*",
        "wretc*",
    }


def test_empty_training_set_yields_zero_scores(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert values(
        model.score(documents(spark, ["blarg", None])), "score", by="doc_id"
    ) == [0, 0]
    assert model.score(documents(spark, [])).collect() == []


def test_toxicity_scores_on_sample_corpus(spark, medium_tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_tables, "labels")
    }
    rows = toxicity_scores(spark, medium_tables).collect()
    assert len(rows) == len(read_table_rows(medium_tables, "documents"))
    assert all(
        row.held_out == held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 1] <= 1 and confusion_matrix[1, 1] >= confusion_matrix[1, 0]
    )
