import random

import pytest
from sentencepiece import SentencePieceProcessor

from parcelyard.llm.queries import PIECE_MODEL, token_counts
from parcelyard.llm.token_counts import count_tokens
from parcelyard.llm.transducer import Transducer
from parcelyard.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, read_table_rows

MODEL_PATH = tokenizer_file(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
PIECE_SCORES = Vocabulary.read(MODEL_PATH).scores
REPETITIVE_TEXTS = [
    f"{prefix}{unit * 3001}x"
    for unit in (" ", "a", "-", "=", "ab", "\r", "* ", "😀")
    for prefix in ("", "abc")
]


def counts(transducer: Transducer, texts: list[str]) -> list[int]:
    return [result.emitted + result.closing for result in transducer.run(texts)]


@pytest.mark.parametrize("chunk", [5, 61, 256])
def test_counts_match_sentencepiece_for_any_chunk_size(chunk):
    rng = random.Random(chunk)
    pieces = list(PIECE_SCORES)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(200)]
    texts += (
        ["".join(rng.choices("aet  -=\n.é", k=300)) for _ in range(50)]
        + REPETITIVE_TEXTS
        + EDGE_CASE_TEXTS[1:]
    )
    transducer = Transducer(PIECE_SCORES, chunk, max_transitions=1000)
    for batch in (texts[::2], texts[1::2]):
        assert counts(
            transducer, [REFERENCE_TOKENIZER.normalize(text) for text in batch]
        ) == list(map(len, REFERENCE_TOKENIZER.encode(batch)))


def test_handles_merges_that_depend_on_final_character():
    # Each pair has a higher merge priority than the previous one, so the last character determines how the first ones merge.
    letters = "".join(map(chr, range(0x400, 0x465)))
    scores = dict.fromkeys(letters, -1000) | {letters[i : i + 2]: i for i in range(100)}
    assert counts(Transducer(scores, chunk=8), [letters, letters[:100], ""]) == [
        51,
        50,
        0,
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("segment", "words"), [(50, 2000), (1 << 16, 500_000)])
def test_counts_tokens_in_long_texts_split_across_tasks(spark, segment, words):
    long_text = " ".join(generate_words(random.Random(7), words))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *REPETITIVE_TEXTS, long_text, " " * 40 * words]),
        (0, long_text),
        (0, long_text),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        MODEL_PATH,
        segment,
    )
    expected = [
        (doc_id, len(REFERENCE_TOKENIZER.encode(text or ""))) for doc_id, text in rows
    ]
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(expected)
    assert_conflicting_columns_preserved(counts_df)


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, []), MODEL_PATH).collect() == []


def test_token_counts_match_sentencepiece_on_sample_corpus(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents")
    expected_counts = map(
        len, REFERENCE_TOKENIZER.encode([row["text"] for row in rows])
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in zip(rows, expected_counts)
    ]
    assert to_multiset(token_counts(spark, medium_tables)) == to_multiset(expected)
