"""Corpus word counts and the unigram model used as a baseline for other scores.

Text is split on ASCII whitespace and only A-Z is lowercased. One end token is appended to each text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from parcelyard.llm.corpus import per_text, valid_utf8_text, unused_column_name
from parcelyard.llm.tasks import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    places,
    shared,
    slices,
    make_struct_array,
)
from parcelyard.scratch import staged

# End-of-text token. The empty string cannot collide with a real word.
END = ""

_SLICES_PER_SUM = 8
_MAX_FREQUENT_WORD_LENGTH = 32
_SMOOTHING = 0.5


def count_words(docs: DataFrame) -> DataFrame:
    """Return a staged ``(word, count)`` table for the corpus. Tasks pre-aggregate before the shuffle."""
    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        _partial_counts, "word string, count bigint"
    )
    return staged(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def score_by_words(
    docs: DataFrame, word_counts: DataFrame, max_broadcast_words: int = 1 << 19
) -> DataFrame:
    """Score each row, replacing ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens, where c is the token's count
    in ``word_counts``, N the total count and V the vocabulary size. Null or blank text has only the end token.

    At most ``max_broadcast_words`` short, frequent words are broadcast for a map-side lookup. The rest
    are joined, so the limit affects shuffle size but not the result.
    """
    frequent, total_tokens, vocab_size, end_count = _summarize_word_counts(
        word_counts, max_broadcast_words
    )
    id_col, lookup_col, joined_col = (
        unused_column_name(docs, name) for name in ("row", "found", "joined")
    )
    lookup_fn = partial(_look_up_frequent, shared(docs.sparkSession, frequent))
    schema = "struct<words: bigint, known: bigint, logs: double, others: array<string>>"
    df = docs.withColumn(lookup_col, per_text(lookup_fn, schema)).drop("text")
    df = staged(df.withColumn(id_col, monotonically_increasing_id()))
    rare_words = df.select(id_col, explode(f"{lookup_col}.others").alias("word")).join(
        word_counts, "word"
    )
    sums = struct(
        count("*").alias("known"),
        F.sum(log10(1 + col("count") / _SMOOTHING)).alias("logs"),
    )
    df = df.withColumn(lookup_col, col(lookup_col).dropFields("others"))
    df = df.join(rare_words.groupBy(id_col).agg(sums.alias(joined_col)), id_col, "left")

    n_known, log_sum = (
        col(lookup_col)[name] + zeroifnull(col(joined_col)[name])
        for name in ("known", "logs")
    )
    n_tokens = col(lookup_col)["words"] + 1
    # Counts are divided by the smoothing constant so that out-of-vocabulary words add 0 to the log sums.
    log_end, log_total = np.log10(
        [1 + end_count / _SMOOTHING, total_tokens / _SMOOTHING + vocab_size + 1]
    ).tolist()
    score_columns = {
        "n_tokens": n_tokens,
        "n_known": n_known + int(end_count > 0),
        "train_tokens": lit(total_tokens).cast("bigint"),
        "base_score": log_sum + log_end - n_tokens * log_total,
    }
    return df.withColumns(score_columns).drop(id_col, lookup_col, joined_col)


def _summarize_word_counts(
    word_counts: DataFrame, max_words: int
) -> tuple[pa.Table, int, int, int]:
    """Return the most frequent short words, total token count, vocabulary size and end token count."""
    magnitude = floor(log2("count"))
    buckets = word_counts.groupBy(magnitude.alias("magnitude")).agg(
        F.sum("count").alias("tokens"),
        count("*").alias("distinct"),
        F.sum(when(col("word") == END, col("count")).otherwise(0)).alias("ends"),
    )
    buckets = sorted(buckets.collect(), reverse=True)
    cumulative_sizes = accumulate(row.distinct for row in buckets)
    cutoff = min(
        (
            row.magnitude
            for row, size in zip(buckets, cumulative_sizes)
            if size <= max_words
        ),
        default=64,
    )
    frequent = word_counts.where(
        (magnitude >= cutoff) & (octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    )
    totals = (
        sum(row[name] for row in buckets) for name in ("tokens", "distinct", "ends")
    )
    return frequent.toArrow().combine_chunks(), *totals


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_tokens(texts: pa.Array) -> pa.Table:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        tokens = pa.concat_arrays([words.distinct, pa.array([END])])
        return pa.table(
            {"word": tokens, "count": np.append(np.bincount(words.codes), len(texts))}
        )

    slice_counts = (
        count_tokens(batch["text"][rows])
        for batch in batches
        for rows in slices(batch["text"])
    )
    for chunk in batched(slice_counts, _SLICES_PER_SUM):
        sums = (
            pa.concat_tables(chunk)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from pa.table(
            {"word": sums["word"], "count": sums["count_sum"]}
        ).to_batches(1 << 16)


def _look_up_frequent(frequent: Broadcast[pa.Table], texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    indices = places(words.distinct, frequent.value["word"])
    logs = np.zeros(len(indices))
    logs[indices >= 0] = np.log10(
        1 + frequent.value["count"].to_numpy()[indices[indices >= 0]] / _SMOOTHING
    )
    is_miss = (indices < 0)[words.codes]
    offsets = lengths_to_offsets(is_miss)[words.offsets]
    misses = to_list_array(offsets, words.distinct.take(words.codes[is_miss]))
    return make_struct_array(
        words=words.counts,
        known=words.counts - np.diff(offsets),
        logs=words.totals(logs),
        others=misses,
    )
