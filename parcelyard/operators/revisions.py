"""Handle sheet revisions. Each revision replaces the entire sheet, and the original is revision 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.profiles import SHEET_KEYS
from parcelyard.scratch import staged

ORDER_CONTENT_COLUMNS = (
    "sku",
    "quantity",
    "recipient",
    "address1",
    "address2",
    "city",
    "state",
    "zip",
)


def with_initial_revision(order_lines: DataFrame) -> DataFrame:
    return order_lines.withColumn("revision", lit(1))


def get_latest_revisions(df: DataFrame) -> DataFrame:
    """Return each sheet's latest ``revision``, materialized so lines can join to it without a shuffle."""
    return broadcast_if_small(
        staged(df.groupBy(*SHEET_KEYS).agg(F.max("revision").alias("revision")))
    )


def find_newer_revisions(resent_lines: DataFrame, processed: DataFrame) -> DataFrame:
    """Return resent sheets that are missing from ``processed`` or have a newer revision than it records."""
    sheets = join_null_safe(
        get_latest_revisions(resent_lines),
        processed.select(*SHEET_KEYS, col("revision").alias("done")),
        SHEET_KEYS,
    )
    return sheets.where(col("done").isNull() | (col("revision") > col("done"))).drop(
        "done"
    )


def filter_latest_revision(df: DataFrame) -> DataFrame:
    return join_null_safe(
        df, get_latest_revisions(df), [*SHEET_KEYS, "revision"], "left_semi"
    )


def apply_corrections(order_lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Return all order lines, with each resent sheet replaced by its latest revision."""
    latest_revisions = get_latest_revisions(resent_lines)
    unchanged = join_null_safe(order_lines, latest_revisions, SHEET_KEYS, "left_anti")
    corrected = join_null_safe(
        resent_lines, latest_revisions, [*SHEET_KEYS, "revision"], "left_semi"
    )
    return with_initial_revision(unchanged).unionByName(
        corrected, allowMissingColumns=True
    )


def get_superseded_rows(order_lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Return the rows of every revision that has been superseded by a later one."""
    all_lines = with_initial_revision(order_lines).unionByName(
        resent_lines, allowMissingColumns=True
    )
    latest_revisions = get_latest_revisions(resent_lines).withColumnRenamed(
        "revision", "latest"
    )
    return (
        join_null_safe(all_lines, latest_revisions, SHEET_KEYS, "inner")
        .where(col("revision") < col("latest"))
        .drop("latest")
    )


def diff_revisions(order_lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Return the orders ``added``, ``removed`` or ``changed`` in each sheet's latest revision.

    Orders are compared as multisets of their raw rows. Identical rows are counted on each side,
    which avoids collecting an order's rows or comparing them pairwise.
    """
    latest_revisions = get_latest_revisions(resent_lines)
    order_keys = [*SHEET_KEYS, "order_id", "revision"]
    old_lines = join_null_safe(
        order_lines, latest_revisions, SHEET_KEYS, "inner"
    ).withColumn("is_new", lit(False))
    new_lines = join_null_safe(
        resent_lines, latest_revisions, [*SHEET_KEYS, "revision"], "left_semi"
    ).withColumn("is_new", lit(True))
    line_counts = (
        old_lines.unionByName(new_lines, allowMissingColumns=True)
        .where(all_not_null("order_id"))
        .groupBy(*order_keys, *ORDER_CONTENT_COLUMNS)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    change_type = (
        when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(bool_or(col("old") != col("new")), "changed")
    )
    orders = line_counts.groupBy(*order_keys).agg(
        change_type.alias("change"),
        F.sum("old").alias("lines_before"),
        F.sum("new").alias("lines_after"),
    )
    return orders.where(all_not_null("change"))
