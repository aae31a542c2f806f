import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from parcelyard.llm.queries import PACKING_TOKENIZER
from parcelyard.llm.vocabulary import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import to_multiset, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Fake key for testing.
SECRET = 'token = "0123456789abcdef0123456789abcdef"'


def write_tables(spark, tables_dir, docs, labels=(), items=()) -> str:
    with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, docs)).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [" ".join(generate_words(rng, 60)) for _ in range(200)]
    # Nonsense words are placeholders for toxic language.
    toxic_texts = [
        " ".join([*generate_words(rng, 60), "grumph blarg"]) for _ in range(40)
    ]
    benchmark_item = " ".join(generate_words(rng, 30))
    retained_rows = [
        *enumerate(clean_texts),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, "no id"),
    ]
    dropped_rows = [
        *enumerate(toxic_texts, 200),
        (400, f"{clean_texts[0]} more"),
        (1, clean_texts[1]),
        (401, f"Quiz: {benchmark_item} End."),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    tables_dir = write_tables(
        spark,
        tmp_path,
        [*retained_rows, *dropped_rows, (402, SECRET)],
        labels,
        [(1, benchmark_item)],
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 1], "<u4").tobytes())
        for doc_id, text in [*retained_rows, (402, 'token = "[REDACTED]"')]
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, tables_dir).select("doc_id", "ids")
    ) == to_multiset(expected)


def test_masking_preserves_schema_and_updates_n_chars(spark):
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, SECRET, "en", "web", len(SECRET)), (2, None, None, None, 5), (3, "a")],
    )
    masked_df = corpus_pipeline.mask_secrets(spark, docs_df, "")
    assert masked_df.dtypes == docs_df.dtypes
    assert to_multiset(masked_df.select("text", "n_chars")) == to_multiset(
        [('token = "[REDACTED]"', 20), (None, 5), ("a", None)]
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
