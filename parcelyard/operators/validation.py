"""Data quality checks for manual review before labels are purchased. Findings never block a line.

Duplicates are detected by aggregating and joining back rather than with window functions, so a
skewed key, such as an ID or address shared by a third of all lines, never ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    lit,
    when,
)

from parcelyard.functions.addresses import address_issue_names, has_no_space
from parcelyard.operators.groups import top_n_per_group, filter_unique_keys
from parcelyard.operators.joins import join_null_safe, broadcast_if_small, key_hash
from parcelyard.profiles import ALL_MERCHANTS, DAY_KEYS, SHEET_KEYS, Profile
from parcelyard.scratch import staged

RECIPIENT_KEY = ("store", "recipient", "address1", "zip")

# Columns reported with each finding so that the line can be located in the sheet and corrected.
SHOWN_CELLS = (
    "product_name",
    "sku",
    "store",
    "order_id",
    "recipient",
    "address1",
    "zip",
)


def find_duplicate_order_ids(
    lines: DataFrame, batch: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Return lines with a duplicate order ID in their batch, with ``copies`` and distinct ``merchants`` counts.

    Null IDs are treated as equal.
    """
    order_keys = [*batch, "order_id"]
    counts = lines.groupBy(*order_keys).agg(
        F.count("*").alias("copies"), count_distinct("merchant").alias("merchants")
    )
    return join_null_safe(lines, counts.where(col("copies") > 1), order_keys, "inner")


def filter_unique_order_ids(
    lines: DataFrame, batch: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Return the lines whose order ID occurs exactly once in their batch."""
    return filter_unique_keys(lines, [*batch, "order_id"])


def find_duplicate_recipients(
    lines: DataFrame, batch: Sequence[str] = DAY_KEYS
) -> DataFrame:
    """Return distinct orders in a batch that have exactly the same store, recipient and address.

    Lines with a duplicate order ID are reported separately and excluded from this check.
    """
    return _sharing_recipient(filter_unique_order_ids(lines, batch), batch)


def _sharing_recipient(orders: DataFrame, batch: Sequence[str]) -> DataFrame:
    keys = [*batch, *RECIPIENT_KEY]
    groups = orders.groupBy(*keys).agg(
        F.count("*").alias("group_size"), F.min("row_id").alias("first_row_id")
    )
    return join_null_safe(orders, groups.where(col("group_size") > 1), keys, "inner")


def _find_duplicate_recipient_candidates(
    orders: DataFrame, batch: Sequence[str]
) -> DataFrame:
    """Prefilter to orders with a duplicate recipient hash, so only their names and addresses are shuffled."""
    orders = orders.withColumn("_recipient", key_hash([*batch, *RECIPIENT_KEY]))
    duplicate_hashes = staged(
        orders.groupBy("_recipient").count().where(col("count") > 1).drop("count")
    )
    return orders.join(
        broadcast_if_small(duplicate_hashes), "_recipient", "left_semi"
    ).drop("_recipient")


def find_address_issues(lines: DataFrame) -> DataFrame:
    """Return one row per line and street address ``issue``."""
    return lines.withColumn("issue", explode(address_issue_names(col("address1"))))


def materialize_validation_input(lines: DataFrame) -> DataFrame:
    """Materialize only the columns the report needs, since each check rescans the input."""
    return staged(
        lines.select("row_id", *SHEET_KEYS, "order_id", "quantity", *RECIPIENT_KEY)
    )


def build_validation_report(
    lines: DataFrame,
    profile: Profile = ALL_MERCHANTS,
    columns: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Return one row per cleaned line and ``issue`` enabled in the profile, with the given columns."""
    order_keys = [*profile.batch, "order_id"]
    duplicate_ids = broadcast_if_small(
        staged(
            lines.groupBy(*order_keys)
            .count()
            .where(col("count") > 1)
            .select(*order_keys)
        )
    )
    unique_id_lines = join_null_safe(lines, duplicate_ids, order_keys, "left_anti")
    duplicate_candidates = _find_duplicate_recipient_candidates(
        unique_id_lines, profile.batch
    )
    row_level_issues = array_append(
        address_issue_names(col("address1")), when(isnull("quantity"), "bad_quantity")
    )
    checks = [
        (lines, explode(row_level_issues)),
        (
            join_null_safe(lines, duplicate_ids, order_keys, "left_semi"),
            lit("duplicate_order_id"),
        ),
        (
            _sharing_recipient(duplicate_candidates, profile.batch),
            lit("duplicate_recipient"),
        ),
    ]
    findings = reduce(
        DataFrame.union,
        (
            df.select("row_id", issue.alias("issue"), *SHEET_KEYS, *columns)
            for df, issue in checks
        ),
    )
    return findings.where(col("issue").isin(*profile.issues))


def compute_validation_flags(
    lines: DataFrame, batch: Sequence[str] = SHEET_KEYS
) -> DataFrame:
    """Compute ``lines``, ``unique_id_lines``, ``has_duplicates`` and ``addresses_ok`` per batch.

    Any duplicate order ID already sets ``has_duplicates``; otherwise every line has a unique ID.
    Recipients can therefore be counted over all lines, and the two checks need no line-level join.
    """
    copies = col("copies")
    order_id_counts = lines.groupBy(*batch, "order_id").agg(
        F.count("*").alias("copies"),
        count_if(has_no_space(col("address1"))).alias("unspaced"),
    )
    batch_stats = order_id_counts.groupBy(*batch).agg(
        F.sum(copies).alias("lines"),
        count_if(copies == 1).alias("unique_id_lines"),
        (F.sum("unspaced") == 0).alias("addresses_ok"),
    )
    recipient_counts = (
        lines.select(*batch, *RECIPIENT_KEY).distinct().groupBy(*batch).count()
    )
    return batch_stats.join(recipient_counts, list(batch)).select(
        *batch,
        "lines",
        "unique_id_lines",
        (least("unique_id_lines", "count") < col("lines")).alias("has_duplicates"),
        "addresses_ok",
    )


def preview(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` lines of each sheet in input order, with their ``position``."""
    return top_n_per_group(lines, SHEET_KEYS, ["row_id"], count)
