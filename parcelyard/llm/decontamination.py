"""Detect benchmark contamination in documents, using only built-in Spark functions.

Text is tokenized into lowercase runs of letters and digits, so formatting and punctuation are ignored.
A passage has as many words as the benchmark item, or fewer at the start or end of the text. The two are
compared by the weighted Jaccard similarity of their shingle multisets.

1. Index each item's rarest shingles, until the combined weight of the rest is too low to reach the
   threshold (prefix filtering). Every sufficiently similar passage therefore has an indexed shingle.
2. Probe that index with the shingle at every word position of every document.
3. Score all passages that cover a hit against the item, using running sums over that range of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelyard.llm.corpus import digest, listed, row_key, text_or_empty
from parcelyard.operators.joins import join_null_safe, broadcast_if_small, join_lookup
from parcelyard.scratch import keeping_only_result, staged

# In scripts written without spaces, each character counts as one word.
_WORD = r"[\x{3040}-\x{9FFF}]|(?:[a-z0-9]++|[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]])++"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    *,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, first_word, passage`` for each matching document-item pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The most similar passage is returned, with
    ties going to the earliest; ``first_word`` is zero-based. Shingles that occur in more items weigh less,
    so shared boilerplate contributes little. An item shorter than a shingle must match exactly.

    Every passage that reaches a positive ``threshold`` is detected, however it was edited. Texts without
    words, including nulls, never match. Null IDs are preserved, and rows with the same ID and text are
    deduplicated.
    """
    matches_df = _find_matches(docs, benchmark, threshold, shingle_words)
    return matches_df.select(
        "key.doc_id", "item_id", "similarity", "first_word", "passage"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    *,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the rest unchanged."""
    return listed(
        docs, _find_matches(docs, benchmark, threshold, shingle_words), "left_anti"
    )


@keeping_only_result
def _find_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    tokenized_df = benchmark.select("item_id", _words().alias("words")).where(
        size("words") > 0
    )
    tokenized_df = staged(tokenized_df.withColumn("item", xxhash64("words")).distinct())
    items_df = tokenized_df.select(
        "item", "words", size("words").alias("length")
    ).distinct()
    items_df = staged(items_df.withColumn("width", least("length", lit(shingle_words))))
    n_items = items_df.count()
    shingles_df = staged(_weighted_shingles(items_df, n_items))
    ranges_df = staged(
        _extract_range_words(
            docs, staged(_candidate_ranges(docs, shingles_df, threshold, shingle_words))
        )
    )
    passages_df = _best_passages(ranges_df, shingles_df, n_items).where(
        col("similarity") >= threshold
    )
    matches_df = join_null_safe(
        ranges_df, broadcast_if_small(staged(passages_df)), ["item", "wording"], "inner"
    )
    clamped_start = greatest("start", lit(0))
    words = F.slice(
        "words", clamped_start + 1, col("start") + col("length") - clamped_start
    )
    matches_df = matches_df.withColumns(
        {"first_word": col("offset") + clamped_start, "words": words}
    )
    sort_key = struct(
        (-col("similarity")).alias("rank"), "first_word", "similarity", "words"
    )
    matches_df = (
        matches_df.groupBy("key", "item")
        .agg(F.min(sort_key).alias("best"))
        .select("key", "item", "best.*")
    )
    matches_df = join_null_safe(
        matches_df,
        broadcast_if_small(tokenized_df.select("item", "item_id")),
        ["item"],
        "inner",
    )
    return matches_df.select(
        "key",
        "item_id",
        "similarity",
        "first_word",
        array_join("words", " ").alias("passage"),
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _starts(words_col: str) -> Column:
    """Generate one row per shingle start position, using the row's ``width`` as the shingle size."""
    last_start = size(words_col) - col("width")
    return explode(when(last_start >= 0, sequence(lit(0), last_start)))


def _first_covering_start(position: Column) -> Column:
    """Return the start of the first passage containing the shingle at ``position``. It may be negative."""
    return position + col("width") - col("length")


def _weight(n_items: int, item_frequency: Column) -> Column:
    """Return the IDF weight as a decimal, so that sums are exact and independent of order."""
    return log1p(n_items / item_frequency).cast("decimal(18, 15)")


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    return F.round(numerator.cast("double") / denominator.cast("double"), 9)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per distinct ``shingle``, with its sorted positions in ``places``."""
    other_cols = [name for name in df.columns if name != "words"]
    shingle = array_join(F.slice("words", col("start") + 1, col("width")), " ").alias(
        "shingle"
    )
    df = df.withColumn("start", _starts("words")).select(*other_cols, "start", shingle)
    return df.groupBy(*other_cols, "shingle").agg(
        sort_array(collect_list("start")).alias("places")
    )


def _weighted_shingles(items_df: DataFrame, n_items: int) -> DataFrame:
    """Return each item's shingles with their ``weight``, their ``in_item`` count and the item's ``total`` weight."""
    shingles_df = staged(
        _explode_shingles(items_df).withColumn("in_item", size("places"))
    )
    weights_df = staged(
        shingles_df.groupBy("shingle").agg(_weight(n_items, count("*")).alias("weight"))
    )
    total_weight = F.sum(col("weight") * col("in_item")).over(
        Window.partitionBy("item")
    )
    return join_lookup(shingles_df, weights_df, "shingle").withColumn(
        "total", total_weight.cast("decimal(28, 15)")
    )


def _explode_shingle_hashes(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``hashes`` into one row per shingle, with its ``start`` and its hash as ``probe``."""
    word_hashes = (
        when(col("width") > i, get("hashes", col("start") + i))
        for i in range(shingle_words)
    )
    return (
        df.withColumn("start", _starts("hashes"))
        .withColumn("probe", xxhash64(*word_hashes))
        .drop("hashes")
    )


def _candidate_ranges(
    docs: DataFrame, shingles_df: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return candidate ``ranges`` per text hash, each with the ``earliest`` and ``latest`` start of an ``item``."""
    most_common_first = Window.partitionBy("item").orderBy("weight", col("places")[0])
    running_weight = F.sum(col("weight") * col("in_item")).over(most_common_first)
    rare_df = shingles_df.withColumn(
        "share", _rounded_ratio(running_weight, col("total"))
    ).where(col("share") >= threshold)
    rare_df = rare_df.select(
        "item", "length", "width", _hash_words(split("shingle", " "))
    )
    index_df = staged(_explode_shingle_hashes(rare_df, shingle_words).drop("start"))

    widths = array(
        *(lit(row.width) for row in index_df.select("width").distinct().collect())
    )
    texts_df = docs.select(
        xxhash64(text_or_empty()).alias("text_hash"), _hash_words(_words())
    )
    probes_df = _explode_shingle_hashes(
        texts_df.withColumn("width", explode(widths.cast("array<int>"))), shingle_words
    ).drop("width")
    hits_df = probes_df.join(broadcast_if_small(index_df), "probe")
    # Group hits into item-length bins to avoid scoring the text between distant hits.
    hits_df = hits_df.groupBy(
        "text_hash", "item", "length", "width", floor(col("start") / col("length"))
    )
    ranges_df = hits_df.agg(
        _first_covering_start(F.min("start")).alias("earliest"),
        F.max("start").alias("latest"),
    )
    range_struct = struct("item", "length", "width", "earliest", "latest")
    return ranges_df.groupBy("text_hash").agg(
        collect_list(range_struct).alias("ranges")
    )


def _extract_range_words(docs: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Extract each range's ``words``, make its bounds relative to ``offset``, and hash both as ``wording``."""
    texts_df = docs.select(
        "doc_id", "text", xxhash64(text_or_empty()).alias("text_hash")
    )
    texts_df = join_lookup(texts_df, candidates_df, "text_hash", "inner").select(
        row_key(), _words().alias("all"), "ranges"
    )
    df = texts_df.select("key", "all", inline("ranges")).withColumn(
        "offset", greatest("earliest", lit(0))
    )
    df = df.withColumns(
        {name: col(name) - col("offset") for name in ("earliest", "latest")}
    )
    df = df.withColumn(
        "words", F.slice("all", col("offset") + 1, col("latest") + col("length"))
    )
    return df.withColumn(
        "wording", digest(concat_ws(" ", "earliest", "latest", "words"))
    ).drop("all")


def _best_passages(
    ranges_df: DataFrame, shingles_df: DataFrame, n_items: int
) -> DataFrame:
    """Return the ``start`` and ``similarity`` of the best passage for each distinct ``wording`` and ``item``.

    The passage is a sliding window. A shingle enters it as ``surplus`` and becomes ``shared`` once the window
    holds fewer earlier occurrences than the item has in total, usually immediately. It then stays shared
    until it leaves the window.
    """
    group_cols = ["item", "wording", "earliest", "latest"]
    df = _explode_shingles(
        ranges_df.drop("key", "offset").distinct().repartition("item", "wording")
    )
    df = join_lookup(
        df, staged(shingles_df.select("shingle", "weight").distinct()), "shingle"
    )
    df = join_null_safe(
        df,
        broadcast_if_small(shingles_df.select("item", "shingle", "in_item")),
        ["item", "shingle"],
    )
    df = df.withColumn("weight", coalesce("weight", _weight(n_items, lit(1))))

    def build_deltas(position: Column, occurrence_index: Column) -> Column:
        enters_at = _first_covering_start(position)
        shared_at = greatest(
            enters_at, get("places", occurrence_index - coalesce("in_item", lit(0))) + 1
        )
        return array(
            *(
                struct(
                    start.alias("start"),
                    lit(shared).alias("shared"),
                    lit(surplus).alias("surplus"),
                )
                for start, shared, surplus in (
                    (enters_at, 0, 1),
                    (shared_at, 1, -1),
                    (position + 1, -1, 0),
                )
            )
        )

    sum_cols = ("shared", "surplus")
    running_window = Window.partitionBy("item", "wording").orderBy("start")
    df = df.select(
        *group_cols, "weight", inline(flatten(transform("places", build_deltas)))
    )
    df = df.groupBy(*group_cols, "start").agg(
        *(F.sum(col("weight") * col(name)).alias(name) for name in sum_cols)
    )
    df = df.withColumns(
        {
            name: F.sum(name).over(running_window).cast("decimal(28, 15)")
            for name in sum_cols
        }
    )
    df = df.where(col("start").between(col("earliest"), col("latest")))
    df = join_lookup(
        df, staged(shingles_df.select("item", "total").distinct()), "item", "inner"
    )
    similarity = _rounded_ratio(col("shared"), col("total") + col("surplus"))
    best = F.min(
        struct((-similarity).alias("rank"), "start", similarity.alias("similarity"))
    ).alias("best")
    return (
        df.groupBy("item", "wording")
        .agg(best)
        .select("item", "wording", "best.start", "best.similarity")
    )
