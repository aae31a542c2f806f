"""Merchant and SKU lookup lists used by the business rules."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    length,
    lit,
    sequence,
    size,
    substr,
    when,
)

from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.scratch import staged

MAX_INLINE_ENTRIES = 2_000


class RuleLists:
    """Match column values against the ``(list_name, entry)`` rows of the rule table.

    The lists are small and manually maintained, so they are inlined into the query plan as
    literals to avoid a join. A table with more than ``inline_entries`` rows is joined instead.
    """

    def __init__(self, table: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        self._table = table.select("list_name", "entry")
        self._inline_entries = inline_entries

    def names(self, list_name: str, value: Column) -> Column:
        """Return whether ``value`` exactly matches a list entry. Nulls evaluate to false."""
        return coalesce(value.isin(self._entries(list_name)), lit(False))

    def with_fragments(self, df: DataFrame, list_name: str, column: str) -> DataFrame:
        """Add ``fragments``: the number of list entries that are substrings of ``column`` (0 if null)."""
        entries = self._entries(list_name)
        if isinstance(entries, list):
            matches = F.filter(
                lit(entries).cast("array<string>"),
                lambda entry: col(column).contains(entry),
            )
            return df.withColumn("fragments", size(matches))
        # Explode each distinct value into all substrings of each entry length, then semi-join to the entries.
        entry_lengths = entries.agg(collect_set(length("entry"))).scalar()
        value_sizes = (
            df.select(column)
            .distinct()
            .withColumn("size", entry_lengths)
            .withColumn("size", explode("size"))
        )
        max_start = length(column) - col("size") + 1
        offsets = value_sizes.withColumn(
            "start", explode(when(max_start >= 1, sequence(lit(1), max_start)))
        )
        substrings = offsets.select(
            column, substr(column, "start", "size").alias("entry")
        )
        matches = substrings.join(broadcast_if_small(entries), "entry", "left_semi")
        match_counts = staged(
            matches.groupBy(column).agg(
                count_distinct("entry").cast("int").alias("fragments")
            )
        )
        return join_null_safe(df, broadcast_if_small(match_counts), [column]).fillna(
            0, ["fragments"]
        )

    def _entries(self, list_name: str) -> list[str] | DataFrame:
        if self._inlined is None:
            return self._table.where(col("list_name") == list_name).select("entry")
        return sorted({entry for name, entry in self._inlined if name == list_name})

    @cached_property
    def _inlined(self) -> list[tuple[str, str]] | None:
        rows = self._table.take(self._inline_entries + 1)
        return rows if len(rows) <= self._inline_entries else None
