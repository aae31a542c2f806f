"""Checks on order sheets that look beyond a single line or a single day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from parcelyard.functions.text import folded, is_us_zip, zip3, zip5
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.joins import join_null_safe, key_hash
from parcelyard.operators.uploads import with_parcel_columns
from parcelyard.profiles import ORDER_KEYS, SHEET_KEYS


def first_line_of_order(lines: DataFrame, *columns: str) -> DataFrame:
    """Per day and order id, these columns of the line with the least ``row_id``, as ``line``."""
    orders = lines.where(all_not_null("order_id")).groupBy(
        key_hash(ORDER_KEYS), *ORDER_KEYS
    )
    return orders.agg(min_by(struct(*columns), "row_id").alias("line")).select(
        *ORDER_KEYS, "line"
    )


def cross_day_repeats(
    order_lines: DataFrame, label_feed: DataFrame, special_feed: DataFrame
) -> DataFrame:
    """Orders that a merchant already sent on an earlier day, and whether they had a label by then."""
    order_days = (
        order_lines.where(all_not_null("order_id"))
        .groupBy("merchant", "order_id", "batch_date")
        .agg(count("*").alias("lines"))
    )
    # After the aggregate an order has one row per day, so this window is short for any id.
    earlier = lag("batch_date").over(
        Window.partitionBy("merchant", "order_id").orderBy("batch_date")
    )
    repeats = order_days.withColumn("previous_date", earlier).where(
        all_not_null("previous_date")
    )
    first_labels = (
        label_feed.unionByName(special_feed, allowMissingColumns=True)
        .where(all_not_null("order_id", "tracking_number"))
        .groupBy("order_id")
        .agg(F.min("batch_date").alias("labelled_on"))
    )
    labelled = coalesce(col("labelled_on") < col("batch_date"), lit(False))
    return join_null_safe(repeats, first_labels, ["order_id"]).select(
        *repeats.columns,
        datediff("batch_date", "previous_date").alias("gap_days"),
        labelled.alias("already_labelled"),
    )


def majority_states(rows: DataFrame) -> DataFrame:
    """Per ``zip3``, the ``usual_state`` that more than half of its rows give, if there is one.

    Three digits make at most a thousand areas, so the result can always be broadcast.
    """
    return (
        rows.where(all_not_null("state") & is_us_zip("zip"))
        .groupBy(zip3("zip").alias("zip3"), "state")
        .count()
        .groupBy("zip3")
        .agg(
            max_by("state", "count").alias("usual_state"),
            F.max("count").alias("usual_lines"),
            F.sum("count").alias("area_lines"),
        )
        .where(col("usual_lines") * 2 > col("area_lines"))
    )


def zip_state_conflicts(order_lines: DataFrame) -> DataFrame:
    """Rows whose state is not exactly the usual one of their ZIP area."""
    rows = order_lines.where(is_us_zip("zip")).select(
        "row_id", *SHEET_KEYS, zip3("zip").alias("zip3"), "state"
    )
    areas = broadcast(majority_states(order_lines))
    return join_null_safe(rows, areas, ["zip3"], "inner").where("state != usual_state")


def consolidation_candidates(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Groups of a sheet's lines that go to one person and address and could share a parcel."""
    addressed = with_parcel_columns(
        lines.where(all_not_null("recipient", "address1", "zip")), catalog
    )
    destination = (
        folded("recipient"),
        folded("address1"),
        folded(coalesce("address2", lit(""))),
        zip5("zip"),
    )
    all_weighed = count("pounds") == count("*")
    groups = addressed.groupBy(*SHEET_KEYS, *destination).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("lines"),
        count_distinct("order_id").alias("orders"),
        when(all_weighed, F.sum("pounds")).cast("double").alias("pounds"),
    )
    return groups.where(col("lines") > 1).select(
        "first_row_id",
        *SHEET_KEYS,
        "lines",
        "orders",
        "pounds",
        (col("lines") - 1).alias("labels_saved"),
    )
