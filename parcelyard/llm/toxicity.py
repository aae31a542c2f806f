"""k-nearest-neighbour toxicity scoring that returns the labelled neighbours as evidence.

Texts are TF-IDF vectors over terms associated with toxicity in the examples (Yang and Pedersen,
"A comparative study on feature selection in text categorization", 1997). Without feature selection,
similarity would be dominated by language and topic rather than by a few insults. Neighbours are found
by exact cosine similarity and their votes are weighted by its square. Platt scaling converts the vote
to a probability, and is fitted on examples held out from both feature selection and the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from parcelyard.llm.block_max import BlockMaxIndex
from parcelyard.llm.corpus import doc_id, per_text, valid_utf8_text
from parcelyard.llm.minhash import SKETCH_SCHEMA, CirculantMinHash
from parcelyard.llm.tasks import (
    SMALL_SLICE_BYTES,
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    ranges,
    shared,
    slices,
    make_struct_array,
)
from parcelyard.scratch import scratch_scope, staged

PREDICTION_SCHEMA = (
    "struct<score: double, terms: array<string>, "
    "neighbours: array<struct<example: bigint, toxic: boolean, similarity: double>>>"
)
_SPLITS = 5
_STEM_LETTERS = 5

_per_text = partial(per_text, slice_bytes=SMALL_SLICE_BYTES)


@dataclass(frozen=True)
class _TermCounts:
    """Sorted sparse (COO) matrix: term id ``terms[i]`` occurs ``counts[i]`` times in text ``texts[i]``."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> _TermCounts:
        return _TermCounts(self.texts[mask], self.terms[mask], self.counts[mask])

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        return weights / np.sqrt(np.bincount(self.texts, weights**2))[self.texts]


@dataclass(frozen=True)
class _ExampleIndex:
    """Nearest-neighbour index of the examples, with their ``toxic`` labels."""

    index: BlockMaxIndex
    idf: np.ndarray
    toxic: np.ndarray
    k: int

    def vote(
        self, term_counts: _TermCounts, texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's toxic vote share, then each neighbour's query index, example index and similarity."""
        weights = term_counts.unit_weights(self.idf)
        offsets = np.searchsorted(term_counts.texts, np.arange(texts + 1))
        neighbours = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_index in np.flatnonzero(np.diff(offsets)):
            span = slice(offsets[query_index], offsets[query_index + 1])
            examples, similarities = self.index.nearest(
                term_counts.terms[span], weights[span], self.k
            )
            neighbours.append(
                (np.full(len(examples), query_index), examples, similarities)
            )
        query_indices, examples, similarities = map(np.concatenate, zip(*neighbours))
        votes = similarities**2
        # Smooth with one full "clean" vote so that a few distant neighbours cannot dominate the score.
        vote_shares = np.bincount(
            query_indices, votes * self.toxic[examples], texts
        ) / (1 + np.bincount(query_indices, votes, texts))
        return vote_shares, query_indices, examples, similarities


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by :func:`fit_toxicity`. Its size is bounded by the examples, not by the corpus."""

    vocabulary: pa.Array
    example_ids: np.ndarray
    voters: _ExampleIndex
    curve: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the toxicity probability, with ``terms`` and ``neighbours`` as evidence.

        Each text is scored as a whole, without a shuffle. Neighbours are sorted by descending
        similarity, then by ascending id. A text with no vocabulary terms, such as an empty or null
        one, has no neighbours and gets the score for a vote share of zero.
        """
        model = shared(docs.sparkSession, self)
        prediction = _per_text(
            lambda texts: model.value.verdicts(texts), PREDICTION_SCHEMA
        )
        return docs.withColumns(
            {name: prediction[name] for name in ("score", "terms", "neighbours")}
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        model = shared(docs.sparkSession, self)
        return docs.where(
            _per_text(
                lambda texts: model.value.verdicts(texts).field("score"), "double"
            )
            < threshold
        )

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        term_counts, _ = _count_terms(texts, self.vocabulary)
        vote_shares, query_indices, examples, similarities = self.voters.vote(
            term_counts, len(texts)
        )
        bounds = np.arange(len(texts) + 1)
        neighbours = make_struct_array(
            example=self.example_ids[examples],
            toxic=self.voters.toxic[examples],
            similarity=similarities,
        )
        return make_struct_array(
            score=_logistic(self.curve[0] + self.curve[1] * vote_shares),
            terms=to_list_array(
                np.searchsorted(term_counts.texts, bounds),
                self.vocabulary.take(term_counts.terms),
            ),
            neighbours=to_list_array(
                np.searchsorted(query_indices, bounds), neighbours
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 20_000,
    min_llr: float = 20.0,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels``, which maps ``doc_id`` to a ``toxic`` label of 0 or 1.

    Up to ``max_examples`` documents are sampled by a hash of the id, and near-duplicates are removed.
    Document frequencies are computed over all of ``docs``. A term is a case-insensitive word or word
    prefix; it is selected if its log-likelihood ratio statistic is at least ``min_llr``.

    Rows with a null id or label are ignored, and conflicting labels resolve to "toxic". With no
    examples, every text scores 0.
    """
    with scratch_scope():
        examples = _sample_examples(docs, labels, max_examples)
        selected_terms = (
            _select_informative_terms(examples, min_llr).toArrow().sort_by("term")
        )
        vocabulary = selected_terms["term"].combine_chunks().cast(pa.string())
        counts_col = _per_text(
            partial(_count_lists, vocabulary),
            "array<struct<term: bigint, count: bigint>>",
        )
        table = (
            examples.select("doc_id", "toxic", "split", counts_col.alias("counts"))
            .toArrow()
            .sort_by("doc_id")
        )
    idf = _inverse_document_frequencies(docs, vocabulary)
    counts = table["counts"].combine_chunks()
    term_counts = _TermCounts(
        *(
            column.to_numpy()
            for column in (counts.value_parent_indices(), *counts.flatten().flatten())
        )
    )
    toxic = table["toxic"].to_numpy()
    splits = table["split"].to_numpy()
    is_selected = (
        pc.list_flatten(selected_terms["used"]).to_numpy().reshape(-1, _SPLITS + 1)
    )

    def build_index_excluding(split: int) -> _ExampleIndex:
        train = term_counts.where(
            is_selected[term_counts.terms, split] & (splits[term_counts.texts] != split)
        )
        return _ExampleIndex(
            BlockMaxIndex(train.texts, train.terms, train.unit_weights(idf)),
            idf,
            toxic,
            k,
        )

    vote_shares = np.zeros(len(toxic))
    for split in range(_SPLITS):
        held_out = term_counts.where(
            is_selected[term_counts.terms, split] & (splits[term_counts.texts] == split)
        )
        vote_shares += build_index_excluding(split).vote(held_out, len(toxic))[0]
    # Split _SPLITS is empty, so excluding it uses all examples. Null out its unselected terms to preserve term ids.
    final_vocabulary = pc.if_else(is_selected[:, _SPLITS], vocabulary, None)
    return ToxicityModel(
        final_vocabulary,
        table["doc_id"].to_numpy(),
        build_index_excluding(_SPLITS),
        _fit_platt_scaling(vote_shares, toxic),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select(doc_id(), valid_utf8_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    hasher = shared(docs.sparkSession, CirculantMinHash(bands=12, rows=3))
    sample = staged(
        texts.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn(
            "buckets",
            _per_text(lambda texts: hasher.value.sketch(texts), SKETCH_SCHEMA)[
                "buckets"
            ],
        )
    )
    # Remove near-duplicates, or every word of a heavily duplicated toxic text would look predictive of toxicity.
    members = sample.select("doc_id", "toxic", explode("buckets").alias("bucket"))
    members = members.withColumn(
        "place",
        row_number().over(Window.partitionBy("bucket", "toxic").orderBy("doc_id")),
    )
    first_rank_counts = members.where(col("place") == 1).groupBy("doc_id").count()
    deduplicated = sample.join(broadcast(staged(first_rank_counts)), "doc_id").where(
        col("count") == size("buckets")
    )
    split = pmod(F.hash("doc_id"), lit(_SPLITS))
    return deduplicated.select("doc_id", "toxic", "text", split.alias("split"))


def _select_informative_terms(examples: DataFrame, min_llr: float) -> DataFrame:
    """Return each selected ``term``, where ``used[i]`` is whether it predicts toxicity with split i held out."""
    label_counts = array(
        *(
            struct(
                count_if(is_train).alias("all"),
                count_if(is_train & col("toxic")).alias("toxic"),
            )
            for is_train in (col("split") != split for split in range(_SPLITS + 1))
        )
    )
    base_rates = [
        (row.toxic + 0.5) / (row.all + 1)
        for row in examples.agg(label_counts).first()[0]
    ]
    columns = [
        f"{label}_{split}" for split in range(_SPLITS) for label in ("clean", "toxic")
    ]
    partial_counts = examples.mapInArrow(
        partial(_count_terms_by_class, columns),
        ", ".join(["term string", *(f"{name} int" for name in columns)]),
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in columns)
    )

    def is_informative(held_out_split: int, base_rate: float) -> Column:
        toxic, clean = (
            sum(
                col(f"{label}_{split}")
                for split in range(_SPLITS)
                if split != held_out_split
            )
            for label in ("toxic", "clean")
        )
        toxic_rate = try_divide(toxic, toxic + clean)
        llr = toxic * log(toxic_rate / base_rate) + zeroifnull(
            clean * log((1 - toxic_rate) / (1 - base_rate))
        )
        return coalesce(
            (toxic_rate >= (1 + base_rate) / 2) & (2 * llr >= min_llr), lit(False)
        )

    is_selected = array(
        *(
            is_informative(split, base_rate)
            for split, base_rate in enumerate(base_rates)
        )
    )
    return counts.select("term", is_selected.alias("used")).where(
        array_contains("used", True)
    )


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        partial(_document_frequencies, vocabulary), "term bigint, documents bigint"
    )
    counts = np.zeros(len(vocabulary) + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        counts[term] = doc_count
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _fit_platt_scaling(vote_shares: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope. Smoothed targets keep both finite."""
    if not len(toxic):
        return np.array([-np.inf, 0.0])
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    features = np.column_stack([np.ones(len(vote_shares)), vote_shares])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[_TermCounts, pa.Array]:
    """Count the vocabulary terms in each text. The vocabulary defaults to all terms in ``texts``."""
    words = TokenizedTexts.of(texts)
    word_parts = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    terms = word_parts.flatten()
    word_ids = word_parts.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    is_nonempty = lengths > 0
    is_long = lengths > _STEM_LETTERS
    stems = pc.utf8_replace_slice(terms.filter(is_long), _STEM_LETTERS, 1 << 31, "*")
    terms = pa.concat_arrays([terms.filter(is_nonempty), stems])
    word_ids = np.concatenate([word_ids[is_nonempty], word_ids[is_long]])
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    word_ids = word_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    terms_per_word = np.bincount(word_ids, minlength=len(words.distinct))
    hits = np.flatnonzero(terms_per_word[words.codes])
    codes = words.codes[hits]
    vocab_size = max(len(vocabulary), 1)
    matched_ids = term_ids[np.argsort(word_ids, kind="stable")][
        ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    flat_indices, counts = np.unique(
        np.repeat(words.owners[hits], terms_per_word[codes]) * vocab_size + matched_ids,
        return_counts=True,
    )
    return _TermCounts(*np.divmod(flat_indices, vocab_size), counts), vocabulary


def _count_lists(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    term_counts, _ = _count_terms(texts, vocabulary)
    return to_list_array(
        np.searchsorted(term_counts.texts, np.arange(len(texts) + 1)),
        make_struct_array(term=term_counts.terms, count=term_counts.counts),
    )


def _count_terms_by_class(
    columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic examples containing each term, per split."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slices(batch["text"], SMALL_SLICE_BYTES)
    ):
        term_counts, vocabulary = _count_terms(chunk["text"])
        column_indices = 2 * chunk["split"].to_numpy() + chunk["toxic"].to_numpy(
            zero_copy_only=False
        )
        doc_counts = np.zeros((len(columns), len(vocabulary)), np.int32)
        np.add.at(doc_counts, (column_indices[term_counts.texts], term_counts.terms), 1)
        yield pa.record_batch([vocabulary, *doc_counts], names=["term", *columns])


def _document_frequencies(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequency per term, plus a final row with its total document count."""
    doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in slices(batch["text"], SMALL_SLICE_BYTES)
    ):
        doc_counts += np.bincount(
            _count_terms(texts, vocabulary)[0].terms, minlength=len(doc_counts)
        )
        doc_counts[-1] += len(texts)
    yield pa.record_batch({"term": np.arange(len(doc_counts)), "documents": doc_counts})
