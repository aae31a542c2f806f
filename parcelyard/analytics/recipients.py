"""Entity resolution: link order lines that belong to the same order, person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    levenshtein,
    lit,
    struct,
    trim,
    when,
)

from parcelyard.functions.text import folded, phone_key, zip5
from parcelyard.operators.cleaning import all_not_null, is_blank
from parcelyard.operators.components import link_rows
from parcelyard.operators.groups import top_n_per_group
from parcelyard.operators.joins import join_null_safe, broadcast_if_small, key_hash
from parcelyard.operators.similarity import MAX_EDITS, near_pairs
from parcelyard.operators.validation import RECIPIENT_KEY
from parcelyard.scratch import staged

# Up to this block size, pairwise comparison is cheaper than building a similarity index.
_COMPARED_LINES = 256


def review_groups(order_lines: DataFrame) -> DataFrame:
    """Group each day's lines into connected components by order id or recipient, excluding singletons."""
    keyed = order_lines.select(
        "row_id",
        "batch_date",
        "order_id",
        when(all_not_null("order_id"), struct("batch_date", "order_id")).alias(
            "by_order"
        ),
        when(all_not_null(*RECIPIENT_KEY), struct("batch_date", *RECIPIENT_KEY)).alias(
            "by_person"
        ),
    )
    linked = link_rows(keyed, "by_order", "by_person")
    groups = linked.groupBy("component").agg(
        F.min("row_id").alias("group_id"),
        count("*").alias("group_lines"),
        count_distinct("order_id").alias("group_orders"),
    )
    multi_line_groups = groups.where(col("group_lines") > 1)
    return join_null_safe(linked, multi_line_groups, ["component"], "inner").drop(
        "order_id", "component"
    )


def households(order_lines: DataFrame) -> DataFrame:
    """Assign each line to a household: a connected component of lines linked by phone or address."""
    street, zip_code = folded("address1"), zip5("zip")
    address = struct(street, folded(coalesce("address2", lit(""))), zip_code)
    keyed = order_lines.select(
        "row_id",
        "merchant",
        is_blank(order_lines).alias("blank"),
        phone_key("phone").alias("by_phone"),
        when((trim("address1") != "") & (zip_code != ""), address).alias("by_address"),
    )
    linked = link_rows(keyed, "by_phone", "by_address").where("NOT blank").drop("blank")
    household_stats = linked.groupBy("component").agg(
        F.min("row_id").alias("household_id"),
        count("*").alias("household_lines"),
        count_distinct("merchant").alias("household_merchants"),
    )
    return join_null_safe(linked, household_stats, ["component"]).drop(
        "merchant", "component"
    )


def near_duplicates(order_lines: DataFrame) -> DataFrame:
    """Return each line's closest fuzzy match on buyer name and street among earlier lines.

    A match has a different order id but the same day, store and five-character ZIP. Its name and street
    are within a combined edit distance of two, and its raw recipient fields are not all identical.

    Day, store and ZIP form the blocking key. Small blocks are compared pairwise after a single shuffle,
    and oversized blocks are searched through a similarity index. Both strategies are exact.
    """
    lines = order_lines.where(all_not_null("order_id", *RECIPIENT_KEY)).select(
        "row_id",
        "batch_date",
        "order_id",
        struct("batch_date", "store", zip5("zip").alias("zip5")).alias("block"),
        folded("recipient").alias("name"),
        folded("address1").alias("street"),
        struct("recipient", "address1", "zip").alias("typed"),
    )
    lines = lines.withColumn("block_hash", key_hash(["block"]))
    large_blocks = staged(
        lines.groupBy("block_hash")
        .count()
        .where(col("count") > _COMPARED_LINES)
        .drop("count")
    )
    if large_blocks.isEmpty():
        matches = _match_pairwise(lines)
    else:
        large_blocks = broadcast_if_small(large_blocks)
        index_matches = _match_by_spelling(
            staged(
                lines.join(large_blocks, "block_hash", "left_semi").drop("block_hash")
            )
        )
        matches = _match_pairwise(
            lines.join(large_blocks, "block_hash", "left_anti")
        ).unionByName(index_matches)
    best_match = F.min(struct("distance", "match_row_id"))
    return matches.groupBy("row_id", "batch_date").agg(
        best_match["match_row_id"].alias("match_row_id"),
        best_match["distance"].alias("distance"),
    )


def _match_pairwise(lines: DataFrame) -> DataFrame:
    """Self-join within each block to pair every line with all of its earlier fuzzy matches."""
    block_keys = ["block_hash", "block"]
    line_cols = ["row_id", "order_id", "name", "street", "typed"]
    lines = lines.select(*block_keys, *line_cols)
    other_lines = lines.withColumnsRenamed(
        {name: f"other_{name}" for name in line_cols}
    )
    is_match = (
        (col("other_row_id") < col("row_id"))
        & (col("other_order_id") != col("order_id"))
        & (col("other_typed") != col("typed"))
        & _is_fuzzy_match()
    )
    pairs = lines.join(other_lines.hint("merge"), block_keys).where(is_match)
    return pairs.select(
        "row_id",
        "block.batch_date",
        col("other_row_id").alias("match_row_id"),
        _total_edit_distance(),
    )


def _match_by_spelling(lines: DataFrame) -> DataFrame:
    """Pair each line with a bounded set of earlier fuzzy matches that includes the closest one.

    To avoid a line-level self-join, distinct spellings are compared instead. Each spelling contributes
    only the few earliest lines that could be another line's best match.
    """
    spelling_keys = ["block", "name", "street"]
    spellings = staged(
        lines.groupBy(*spelling_keys).agg(F.min("row_id").alias("spelling"))
    )
    lines = staged(join_null_safe(lines, spellings, spelling_keys).drop(*spelling_keys))
    representatives = staged(_earliest_lines(lines))
    neighbours = (
        _near_spellings(spellings)
        .join(representatives.withColumnRenamed("spelling", "neighbour"), "neighbour")
        .groupBy("spelling", "distance", "match_order_id")
        .agg(F.min("match_row_id").alias("match_row_id"))
    )
    neighbours = top_n_per_group(
        neighbours, ["spelling", "distance"], ["match_row_id"], 2
    )
    candidates = representatives.withColumn("distance", lit(0)).unionByName(
        neighbours, allowMissingColumns=True
    )
    is_match = (
        (col("match_row_id") < col("row_id"))
        & (col("match_order_id") != col("order_id"))
        & ~col("match_typed").eqNullSafe(col("typed"))
    )
    matches = join_null_safe(lines, candidates, ["spelling"], "inner").where(is_match)
    return matches.select("row_id", "batch_date", "match_row_id", "distance")


def _earliest_lines(lines: DataFrame) -> DataFrame:
    """Return up to five candidate lines per spelling.

    They include the earliest line left after excluding any one order id and raw value (``typed``).
    Keeping two orders per raw value and two raw values per order is sufficient: excluding one of
    each then removes at most four lines.
    """
    earliest = lines.groupBy("spelling", "typed", "order_id").agg(
        F.min("row_id").alias("row_id")
    )
    for extra_keys, limit in ((["typed"], 2), (["order_id"], 2), ([], 5)):
        earliest = top_n_per_group(
            earliest, ["spelling", *extra_keys], ["row_id"], limit
        ).drop("position")
    return earliest.toDF("spelling", "match_typed", "match_order_id", "match_row_id")


def _near_spellings(spellings: DataFrame) -> DataFrame:
    """Return ``(spelling, neighbour, distance)`` for distinct spellings in a block within two edits."""
    # The concatenated edit distance never exceeds the sum of the per-field distances, so no match is missed.
    texts = spellings.select(
        col("spelling").alias("id"),
        "block",
        concat_ws("|", "name", "street").alias("text"),
    )
    fields = spellings.select("spelling", "block", "name", "street")
    return (
        near_pairs(texts)
        .toDF("spelling", "neighbour")
        .join(fields, "spelling")
        .join(
            fields.toDF("neighbour", "block", "other_name", "other_street"),
            ["neighbour", "block"],
        )
        .where(_is_fuzzy_match())
        .select("spelling", "neighbour", _total_edit_distance())
    )


def _edit_distance(field: str) -> Column:
    """Return the Levenshtein distance from ``field`` to ``other_<field>``, or -1 if it exceeds ``MAX_EDITS``."""
    return levenshtein(field, f"other_{field}", MAX_EDITS)


def _total_edit_distance() -> Column:
    return (_edit_distance("name") + _edit_distance("street")).alias("distance")


def _is_fuzzy_match() -> Column:
    return (
        (_edit_distance("name") >= 0)
        & (_edit_distance("street") >= 0)
        & (_total_edit_distance() <= MAX_EDITS)
    )
