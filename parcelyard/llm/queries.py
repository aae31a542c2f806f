"""Entry points of the form ``query(spark, tables)`` that run each operator with this corpus's settings.

``tables`` is a directory with the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from parcelyard.llm.corpus import doc_id, fold, read_table, text_or_empty
from parcelyard.llm.credentials import find_secrets
from parcelyard.llm.decontamination import find_contamination
from parcelyard.llm.likelihood import SubwordModel
from parcelyard.llm.near_duplicates import near_duplicate_groups
from parcelyard.llm.neighbours import nearest_neighbours
from parcelyard.llm.packing import tokenize_into_pieces, pack_pieces
from parcelyard.llm.sharding import shard_documents
from parcelyard.llm.token_counts import count_tokens
from parcelyard.llm.toxicity import ToxicityModel, fit_toxicity
from parcelyard.llm.vocabulary import Vocabulary, tokenizer_file
from parcelyard.llm.word_counts import count_words, score_by_words

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS, END_ID = 4096, 1
SHARDS = 24
TOXICITY_TEST_FOLD, LIKELIHOOD_TEST_FOLD = 0, 1
QUERY_EVERY = 100


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the test fold."""
    return fit_toxicity(docs, labels.where(fold() != TOXICITY_TEST_FOLD))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents into pieces and add an ``ids_crc32`` checksum to each."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), CONTEXT_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and labelled examples that explain it."""
    docs = _read_documents(spark, tables)
    return (
        toxicity_model(docs, read_table(spark, tables, "labels"))
        .score(docs)
        .select(
            "doc_id",
            _is_held_out(TOXICITY_TEST_FOLD),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
            "terms",
            "neighbours",
        )
    )


def likelihood_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, with a word-level baseline."""
    docs = _read_documents(spark, tables).select(
        "doc_id", "text", _is_held_out(LIKELIHOOD_TEST_FOLD)
    )
    word_counts = count_words(docs.where(~col("held_out")))
    model = SubwordModel.of(Vocabulary.read(tokenizer_file(PIECE_MODEL))).fitted(
        word_counts
    )
    scored = score_by_words(model.score(docs), word_counts)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts in the same shard."""
    return shard_documents(_read_documents(spark, tables), SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the strong matches.

    An assignment's span runs from the start of its name to the end of its value.
    """

    def to_sortable_entry(span: Column, index: Column) -> Column:
        text = concat_ws(":", span.kind, span.origin, span.end)
        return struct(span.origin, span.kind != "assign", index, text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(_read_documents(spark, tables)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size("credentials").cast("bigint").alias("n_credentials"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_groups(_read_documents(spark, tables))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * overlap >= 75 * (x.n_shingles + y.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        _read_documents(spark, tables), tokenizer_file(PIECE_MODEL)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sequence id and offset assigned to every document piece."""
    return pack_pieces(
        training_pieces(_read_documents(spark, tables)).drop("ids"), CONTEXT_TOKENS
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the item and the matching passage."""
    return find_contamination(
        _read_documents(spark, tables), read_table(spark, tables, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten nearest neighbours among all embeddings for each one whose id is divisible by 100."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % QUERY_EVERY == 0))


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents").select(doc_id(), "text")


def _is_held_out(test_fold: int) -> Column:
    return fold().eqNullSafe(test_fold).alias("held_out")
