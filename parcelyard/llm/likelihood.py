"""Document likelihood under a unigram subword model, marginalised over all segmentations.

Text is split on ASCII whitespace, A to Z are lowercased, and each word is prefixed with a space.
The model samples pieces independently until it samples the end token. No piece spans two words, so a
text's marginal probability is the product of its words' marginals (Kudo, "Subword regularization", 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.llm.corpus import per_text
from parcelyard.llm.lattice import Lattice, PieceTrie
from parcelyard.llm.tasks import WordCache, TokenizedTexts, shared, slices
from parcelyard.llm.vocabulary import SPACE_MARK, UNIGRAM, Vocabulary
from parcelyard.llm.word_counts import END

_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class SubwordModel:
    """Unigram model. ``log_chances`` holds the natural log probability of each piece, then of the end token."""

    pieces: list[bytes]
    trie: PieceTrie
    log_chances: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, end_prob: float = 1e-3) -> SubwordModel:
        """Build a model from the vocabulary's scores.

        Merge ranks are converted to probabilities using Zipf's law. Every single byte is included as a
        fallback piece, defaulting to the lowest score, so that every text has a segmentation.
        """
        scores = vocabulary.scores
        if vocabulary.kind != UNIGRAM:
            ranked_pieces = sorted(
                scores, key=lambda piece: (len(piece.encode()) > 1, -scores[piece])
            )
            scores = {
                piece: -math.log(rank) for rank, piece in enumerate(ranked_pieces, 1)
            }
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values(), default=0.0)
        )
        weights |= {
            piece.replace(SPACE_MARK, " ").encode(): score
            for piece, score in scores.items()
        }
        pieces = [piece for piece in weights if b" " not in piece[1:]]
        log_probs = np.array([weights[piece] for piece in pieces])
        log_probs += math.log1p(-end_prob) - np.logaddexp.reduce(log_probs)
        return cls(pieces, PieceTrie(pieces), np.append(log_probs, math.log(end_prob)))

    def fitted(
        self,
        word_counts: DataFrame,
        num_iterations: int = 2,
        prior_weight: float = 1000.0,
    ) -> SubwordModel:
        """Return a copy with piece probabilities fitted to a corpus by expectation maximisation (EM).

        Each iteration scans all distinct words from ``count_words`` and collects one expected count per piece.
        This model is a prior worth ``prior_weight`` observations, so an empty corpus leaves it unchanged.
        """
        model, spark = self, word_counts.sparkSession
        for _ in range(num_iterations):
            counts = word_counts.mapInArrow(
                partial(_expected_piece_counts, shared(spark, model)),
                "piece bigint, uses double",
            )
            counts = counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
            totals = prior_weight * np.exp(self.log_chances)
            totals[counts["piece"].to_numpy()] += counts["uses"].to_numpy()
            model = replace(self, log_chances=np.log(totals / totals.sum()))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text. Null or blank text scores as the end token alone.

        Rows are scored independently, without a shuffle. The score is finite for any text length.
        """
        cache = shared(docs.sparkSession, WordCache(self._log_marginals))
        end_log_prob = self.log_chances[-1]

        def score_texts(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts.of(pc.ascii_lower(texts))
            return pa.array(
                (
                    words.totals(cache.value.values(words.distinct).to_numpy())
                    + end_log_prob
                )
                / math.log(10)
            )

        return docs.withColumn("score", per_text(score_texts, "double"))

    def lattice(self, words: pa.Array) -> Lattice:
        return Lattice(self.trie, self.log_chances, words)

    def _log_marginals(self, words: pa.Array) -> pa.Array:
        chunks = [
            self.lattice(words[rows]).log_marginals()
            for rows in slices(words, _LATTICE_BYTES)
        ]
        return pa.array(np.concatenate(chunks))


def _expected_piece_counts(
    model: Broadcast[SubwordModel], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(model.value.log_chances))
    for batch in batches:
        is_end = pc.equal(batch["word"], END)
        counts[-1] += batch["count"].filter(is_end).to_numpy().sum()
        batch = batch.filter(pc.invert(is_end))
        for rows in slices(batch["word"], _LATTICE_BYTES):
            counts += model.value.lattice(batch["word"][rows]).expected_uses(
                batch["count"][rows].to_numpy()
            )
    yield pa.record_batch({"piece": np.flatnonzero(counts), "uses": counts[counts > 0]})
