import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelyard.llm.likelihood import SubwordModel
from parcelyard.llm.queries import PIECE_MODEL, likelihood_scores
from parcelyard.llm.vocabulary import NORMAL, UNIGRAM, Piece, Vocabulary, tokenizer_file
from parcelyard.llm.word_counts import count_words, score_by_words
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows, values

PIECE_PROBABILITIES = {
    "▁": 0.1,
    "a": 0.2,
    "b": 0.1,
    "ab": 0.2,
    "▁a": 0.15,
    "bab": 0.05,
    "▁ab": 0.1,
    "é": 0.05,
    "q": 1e-4,
}
MODEL = SubwordModel.of(
    Vocabulary(
        [Piece(text, math.log(p), NORMAL) for text, p in PIECE_PROBABILITIES.items()],
        UNIGRAM,
    )
)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split() + [b""]


def enumerate_segmentations(remaining: bytes):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(MODEL.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


def expected_word_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()

    def score(doc_tokens: list[bytes]):
        probabilities = (
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in doc_tokens
        )
        return pytest.approx(sum(map(math.log10, probabilities)), abs=1e-9, rel=1e-9)

    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            score(doc_tokens),
        )
        for doc_tokens in map(tokens, texts)
    ]


def collect_word_scores(df) -> list[tuple]:
    return values(df, "n_tokens", "n_known", "train_tokens", "base_score", by="doc_id")


def test_score_marginalizes_over_all_segmentations(spark):
    texts = [None, "", " \n", "ABAB", "ab\tbab  é", "😀 aab"]
    normalized_texts = (
        b"".join(b" " + word for word in tokens(text)[:-1]) for text in texts
    )
    likelihoods = [
        sum(
            math.exp(MODEL.log_chances[[*path, -1]].sum())
            for path in enumerate_segmentations(text)
        )
        for text in normalized_texts
    ]
    assert values(
        MODEL.score(documents(spark, texts)), "score", by="doc_id"
    ) == pytest.approx(np.log10(likelihoods))
    assert np.exp(MODEL.log_chances).sum() == pytest.approx(1)


def test_expected_piece_counts_weight_segmentations_by_probability():
    word_counts = {"abab": 3, "b": 1, "éab": 2}
    expected = np.zeros(len(MODEL.log_chances))
    for word, count in word_counts.items():
        paths = list(enumerate_segmentations(f" {word}".encode()))
        probabilities = np.array(
            [math.exp(MODEL.log_chances[path].sum()) for path in paths]
        )
        for path, posterior in zip(paths, probabilities / probabilities.sum()):
            np.add.at(expected, path, count * posterior)
    actual = MODEL.lattice(pa.array(list(word_counts))).expected_uses(
        np.array(list(word_counts.values()))
    )
    assert actual == pytest.approx(expected)


def test_each_em_iteration_increases_likelihood(spark):
    docs_df = documents(spark, ["bab babbab bab b"] * 200)
    word_counts = count_words(docs_df)
    models = [MODEL.fitted(word_counts, iterations) for iterations in range(3)]
    scores = [model.score(docs_df).first().score for model in models]
    assert scores[0] < scores[1] < scores[2] < 0
    assert np.exp(models[2].log_chances).sum() == pytest.approx(1)


def test_very_long_texts_and_words_do_not_underflow(spark):
    docs_df = documents(spark, ["", "ab", "ab " * 2_000_000, "ab" * 50_000])
    empty_score, single_score, repeated_score, long_word_score = values(
        MODEL.score(docs_df), "score", by="doc_id"
    )
    assert repeated_score - empty_score == pytest.approx(
        2_000_000 * (single_score - empty_score)
    )
    assert -50_000 < long_word_score < -10_000


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("frequent_words", [0, 3, 1000])
def test_word_scores_are_independent_of_broadcast_size(spark, frequent_words):
    train_texts = [*EDGE_CASE_TEXTS[:8], "a a a A two " + "x" * 50, "x" * 50]
    texts = [*EDGE_CASE_TEXTS, "x" * 50 + " unseen a"]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, 2 * list(enumerate(texts)))
    )
    scored_df = score_by_words(
        MODEL.score(docs_df), count_words(documents(spark, train_texts)), frequent_words
    )
    assert collect_word_scores(scored_df) == expected_word_scores(
        train_texts, [text for text in texts for _ in range(2)]
    )
    assert_conflicting_columns_preserved(scored_df)


def test_fitting_and_scoring_handle_empty_corpus(spark):
    word_counts = count_words(documents(spark, []))
    assert MODEL.fitted(word_counts).log_chances == pytest.approx(MODEL.log_chances)
    null_id_df = make_df(spark, DOCUMENTS_SCHEMA, [(None, "a b")])
    assert collect_word_scores(score_by_words(null_id_df, word_counts)) == [
        (3, 0, 0, pytest.approx(0))
    ]
    assert (
        score_by_words(MODEL.score(documents(spark, [])), word_counts).collect() == []
    )


def test_likelihood_scores_on_sample_corpus(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_tables, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    result_df = likelihood_scores(spark, small_tables)
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    assert collect_word_scores(result_df) == expected_word_scores(
        train_texts, [texts[doc_id] for doc_id in sorted(texts)]
    )
    held_out_scores = {
        row.doc_id: row.score for row in result_df.collect() if row.held_out
    }
    unfitted_model = SubwordModel.of(Vocabulary.read(tokenizer_file(PIECE_MODEL)))
    baseline_df = unfitted_model.score(
        documents(spark, [texts[doc_id] for doc_id in held_out_ids])
    )
    assert held_out_scores.keys() == held_out_ids
    assert sum(held_out_scores.values()) > 0.8 * sum(
        row.score for row in baseline_df.collect()
    )
