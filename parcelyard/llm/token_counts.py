"""Exact token counts for a SentencePiece BPE model, using a transducer that never materialises tokens.

Most texts are counted without a shuffle. Very long texts are split into segments and distributed across
the cluster. Each segment maps entry states to exit states and counts, and Spark composes these maps.
"""

from __future__ import annotations

from functools import cached_property
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from parcelyard.llm.corpus import (
    per_text,
    valid_utf8_text,
    unused_column_name,
    text_or_empty,
)
from parcelyard.llm.tasks import shared
from parcelyard.llm.transducer import LOOKBACK, Transducer
from parcelyard.llm.vocabulary import BPE, UNUSED, USER_DEFINED, Vocabulary
from parcelyard.operators.joins import join_lookup
from parcelyard.scratch import staged

_CONTEXT = 2 * LOOKBACK
_TRANSITION_SCHEMA = (
    "struct<entry: string, emitted: bigint, pending: string, closing: bigint>"
)


def count_tokens(
    docs: DataFrame, model_file: str, segment_length: int = 1 << 16
) -> DataFrame:
    """Add ``n_tokens``, matching SentencePiece's token count without BOS and EOS tokens.

    Null or empty texts have zero tokens, and strings such as ``<s>`` are treated as plain text. Each row
    is counted independently and returned once. ``segment_length`` (in characters) does not affect counts.
    """
    if segment_length < _CONTEXT:
        raise ValueError(f"A segment must have at least {_CONTEXT} characters.")
    counter = shared(docs.sparkSession, _TokenCounter(model_file, segment_length))
    row_id_col = unused_column_name(docs, "row")
    total_col = unused_column_name(docs, "composed")

    def count_unsegmented(text: Column) -> Column:
        return per_text(lambda texts: counter.value.counts(texts), "bigint", text)

    is_long = octet_length(text_or_empty()) > segment_length
    long_docs = staged(
        docs.where(is_long).withColumn(row_id_col, monotonically_increasing_id())
    )
    totals = _compose_segment_counts(
        long_docs.select(col(row_id_col).alias("row"), "text"), counter
    ).toDF(row_id_col, total_col)
    # Fall back to counting the whole text if a segment's entry state is missing from its state map.
    fallback_text = when(col(total_col).isNull(), valid_utf8_text()).otherwise("")
    long_docs = join_lookup(long_docs, staged(totals), row_id_col).withColumn(
        "n_tokens", coalesce(total_col, count_unsegmented(fallback_text))
    )
    return (
        docs.where(~is_long)
        .withColumn("n_tokens", count_unsegmented(valid_utf8_text()))
        .union(long_docs.drop(row_id_col, total_col))
    )


def _compose_segment_counts(
    docs: DataFrame, counter: Broadcast[_TokenCounter]
) -> DataFrame:
    """Compose segment state maps into a token count per ``row``, or null if an entry state is missing."""
    segment_array = per_text(
        lambda texts: counter.value.segments(texts), "array<string>"
    )
    segments_df = docs.select(
        "row", posexplode(segment_array).alias("number", "text")
    ).repartition("row", "number")
    transitions = per_text(
        lambda segments: counter.value.state_maps(segments),
        f"array<{_TRANSITION_SCHEMA}>",
    )
    state_maps = segments_df.select(
        "row", struct("number", transitions.alias("moves")).alias("map")
    )
    state_maps = state_maps.groupBy("row").agg(
        sort_array(collect_list("map"))["moves"].alias("maps")
    )

    def apply_state_map(acc: Column, state_map: Column) -> Column:
        matched = get(
            F.filter(
                state_map, lambda transition: transition["entry"] == acc["pending"]
            ),
            0,
        )
        return matched.withField("emitted", matched["emitted"] + acc["emitted"])

    initial = struct(lit(""), lit(0), lit(""), lit(0)).cast(_TRANSITION_SCHEMA)
    return state_maps.select(
        "row",
        aggregate(
            "maps",
            initial,
            apply_state_map,
            lambda acc: acc["emitted"] + acc["closing"],
        ),
    )


class _TokenCounter:
    """Token counter that applies the model's normaliser, then a transducer compiled lazily on each worker."""

    def __init__(self, model_file: str, segment_length: int):
        vocabulary = Vocabulary.read(model_file)
        has_unsupported_pieces = any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in vocabulary.pieces
        )
        if (
            vocabulary.kind != BPE
            or not vocabulary.byte_fallback
            or has_unsupported_pieces
        ):
            raise ValueError(
                f"{model_file} must be BPE with byte fallback, without user-defined or unused pieces."
            )
        self._scores = vocabulary.scores
        self._segment = segment_length
        self._normaliser = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._scores)

    def counts(self, texts: pa.Array) -> pa.Array:
        outcomes = self._transducer.run(self._normalised(texts))
        return pa.array(
            [outcome.emitted + outcome.closing for outcome in outcomes], pa.int64()
        )

    def segments(self, texts: pa.Array) -> pa.Array:
        """Split texts into segments with left context. The first is padded with spaces, which no piece contains."""
        padded = (" " * _CONTEXT + text for text in self._normalised(texts))
        width = _CONTEXT + self._segment
        step = self._segment
        segments = [
            [
                text[start : start + width]
                for start in range(0, len(text) - _CONTEXT, step)
            ]
            for text in padded
        ]
        return pa.array(segments, pa.list_(pa.string()))

    def state_maps(self, segments: pa.Array) -> pa.Array:
        """Run each segment from every entry state reached by reading its left context at different offsets."""
        texts = segments.to_pylist()
        context_outcomes = self._transducer.run(
            [text[offset:_CONTEXT] for text in texts for offset in range(LOOKBACK)]
        )
        entry_states = [
            sorted({outcome.pending for outcome in group})
            for group in batched(context_outcomes, LOOKBACK)
        ]
        outcomes = iter(
            self._transducer.run([text[_CONTEXT:] for text in texts], entry_states)
        )
        return pa.array(
            [[next(outcomes)._asdict() for _ in states] for states in entry_states]
        )

    def _normalised(self, texts: pa.Array) -> list[str]:
        return [self._normaliser.normalize(text) for text in texts.to_pylist()]
