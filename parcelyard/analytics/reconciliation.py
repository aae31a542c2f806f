"""Reconciliation reports for orders, manifests and returned labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from parcelyard.analytics.orders import first_line_of_order
from parcelyard.functions.dates import days_between
from parcelyard.functions.parcels import item_label
from parcelyard.functions.text import folded, zip5
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.groups import Groups, apply_per_group
from parcelyard.operators.joins import join_null_safe, broadcast_if_small
from parcelyard.operators.labels import live_labels
from parcelyard.profiles import FILE_KEYS, ORDER_KEYS, SHEET_KEYS
from parcelyard.scratch import staged


def reconcile_manifests(manifests: DataFrame, label_feed: DataFrame) -> DataFrame:
    """Classify each expected or returned tracking file as ``received``, ``missing`` or ``unlisted``."""
    returned_files = label_feed.groupBy(*FILE_KEYS).agg(
        count("*").alias("feed_rows"),
        count_distinct("tracking_number").alias("labels"),
        F.min("received_at").alias("received_at"),
    )
    file_state = (
        when(col("feed_rows").isNull(), "missing")
        .when(col("listed"), "received")
        .otherwise("unlisted")
    )
    files = _listed_files(manifests).join(returned_files, FILE_KEYS, "full")
    return files.select(
        *FILE_KEYS,
        file_state.alias("file_state"),
        "feed_rows",
        "labels",
        days_between("batch_date", "received_at").alias("days_late"),
    ).fillna(0, ["feed_rows", "labels"])


def untracked_lines(
    lines: DataFrame,
    label_feed: DataFrame,
    special_feed: DataFrame,
    manifests: DataFrame,
) -> DataFrame:
    """Return lines with no tracking number after a shared tracking run, with the likely ``reason``.

    The feeds are aggregated to one row per order first, so the join cannot fan out.
    """
    feed = label_feed.join(
        broadcast_if_small(_listed_files(manifests)), FILE_KEYS, "left"
    )
    feed = feed.unionByName(
        special_feed.withColumn("listed", lit(True)), allowMissingColumns=True
    )
    feed = feed.where(all_not_null("order_id"))
    has_tracking = all_not_null("tracking_number")
    same_day_status = feed.groupBy(*ORDER_KEYS).agg(
        count_if(has_tracking & col("listed")).alias("tracked"),
        bool_or(has_tracking).alias("labelled"),
    )
    labelled_orders = (
        feed.where(has_tracking)
        .select("order_id", lit(True).alias("labelled_ever"))
        .distinct()
    )
    untracked = join_null_safe(lines, same_day_status, ORDER_KEYS).where(
        coalesce("tracked", lit(0)) == 0
    )
    reason = (
        when(col("order_id").isNull(), "no_order_id")
        .when(col("labelled"), "unlisted_file")
        .when(col("labelled_ever"), "other_day")
        .when(~col("labelled"), "rejected")
        .otherwise("no_label")
    )
    return join_null_safe(untracked, labelled_orders, ["order_id"]).select(
        "row_id", *SHEET_KEYS, "order_id", "sku", reason.alias("reason")
    )


def orphan_labels(returned_labels: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return labels with no order on their batch date, with the order's latest earlier date, if any."""
    order_days = (
        order_lines.where(all_not_null("order_id"))
        .groupBy(*ORDER_KEYS, "merchant")
        .agg(F.min("row_id").alias("row_id"))
    )
    labels = returned_labels.where(all_not_null("tracking_number"))
    orphans = staged(
        join_null_safe(labels, order_days, ORDER_KEYS, "left_anti")
        .groupBy("batch_date", "broker", "tracking_number", "order_id")
        .agg(F.max("cost").cast("double").alias("cost"))
    )
    # Join fan-out is bounded: each order id has one row per sheet on one side and one per day on the other.
    order_history = order_days.withColumnsRenamed(
        {"batch_date": "order_date", "merchant": "order_merchant"}
    )
    age_days = datediff("batch_date", "order_date")
    latest_prior_orders = (
        join_null_safe(
            orphans.select(*ORDER_KEYS).distinct(), order_history, ["order_id"], "inner"
        )
        .where(age_days > 0)
        .groupBy(*ORDER_KEYS)
        .agg(
            min_by(
                struct("order_date", "order_merchant"), struct(age_days, "row_id")
            ).alias("order")
        )
    )
    return join_null_safe(orphans, latest_prior_orders, ORDER_KEYS).select(
        *orphans.columns, "order.*"
    )


def repaired_id_matches(
    returned_labels: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return unmatched labels that match exactly one same-day order after normalizing the order id.

    A spreadsheet that parses an id as a number strips leading zeros and surrounding spaces and may
    append ``.0``, so the comparison ignores these.
    """
    normalized_id = regexp_replace(trim("order_id"), r"\A0*(\d+?)(\.0+)?\z", "$1")
    orders = order_lines.where(all_not_null("order_id")).select(*ORDER_KEYS).distinct()
    labels = returned_labels.where(all_not_null("order_id", "tracking_number"))
    labels = labels.select(*ORDER_KEYS, "broker", "tracking_number").withColumn(
        "bare_id", normalized_id
    )
    candidates = orders.groupBy("batch_date", normalized_id.alias("bare_id")).agg(
        count("*").alias("orders"), F.min("order_id").alias("matched_order_id")
    )
    unmatched = join_null_safe(labels, orders, ORDER_KEYS, "left_anti").distinct()
    matched = join_null_safe(
        unmatched, candidates.where("orders = 1"), ["batch_date", "bare_id"], "inner"
    )
    return matched.select(
        "batch_date", "broker", "tracking_number", "order_id", "matched_order_id"
    )


def labels_to_void(
    labels: DataFrame, superseded_lines: DataFrame, current_lines: DataFrame
) -> DataFrame:
    """Return the distinct labels that match a superseded line but no current line.

    Labels join to cleaned lines on batch date, order id, recipient, street and ZIP. A match is rejected if
    the label is in another merchant's folder or is stamped with a different item. ``change`` indicates
    whether the order was ``removed`` from the merchant's sheet or only ``changed``.
    """
    join_keys = [*ORDER_KEYS, *_destination()]
    labels = labels.withColumnRenamed("merchant", "folder").withColumns(_destination())
    same_item = concat(lit(" "), "rubber_stamp").endswith(concat(lit(" "), "item"))
    is_match = coalesce(col("folder") == col("merchant"), lit(True)) & coalesce(
        same_item, lit(True)
    )

    def match_labels(candidates: DataFrame, lines: DataFrame) -> DataFrame:
        item = item_label(col("sku"), col("quantity")).alias("item")
        parcels = (
            lines.where(all_not_null("order_id"))
            .withColumns(_destination())
            .select(*join_keys, "merchant", item)
        )
        return join_null_safe(candidates, parcels.distinct(), join_keys, "inner").where(
            is_match
        )

    affected = (
        match_labels(labels, superseded_lines)
        .groupBy(*labels.columns)
        .agg(F.min("merchant").alias("owner"))
    )
    affected = staged(affected)
    still_valid = match_labels(affected, current_lines).select("tracking_number")
    to_void = affected.join(
        still_valid, "tracking_number", "left_anti"
    ).withColumnRenamed("owner", "merchant")
    sheet_order_keys = [*SHEET_KEYS, "order_id"]
    current_orders = current_lines.select(
        *sheet_order_keys, lit("changed").alias("change")
    ).distinct()
    return (
        join_null_safe(to_void, current_orders, sheet_order_keys)
        .fillna("removed", ["change"])
        .select(
            "tracking_number", *sheet_order_keys, "change", col("cost").cast("double")
        )
    )


def repeat_purchases(label_feed: DataFrame) -> DataFrame:
    """Return active labels purchased after the first one for the same order id, weight and ZIP."""
    parcel_keys = ["order_id", "weight_oz", "zip5"]

    def prepare_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("zip5", zip5("zip")).where(all_not_null(*parcel_keys))

    def rank_purchases(labels: DataFrame, groups: Groups) -> DataFrame:
        order_by = [
            isnull("label_created_at"),
            col("label_created_at"),
            col("tracking_number"),
        ]
        first_tracking = min_by("tracking_number", struct(*order_by))
        return groups.total(
            groups.number(labels, "purchase_no", order_by),
            "first_tracking_number",
            first_tracking,
        )

    labels = live_labels(
        label_feed, *ORDER_KEYS, "weight_oz", "zip", "label_created_at", "cost"
    )
    purchases = apply_per_group(
        prepare_keys(labels),
        parcel_keys,
        rank_purchases,
        sized_like=prepare_keys(label_feed),
    )
    return purchases.where(col("purchase_no") > 1).select(
        "tracking_number",
        *ORDER_KEYS,
        "purchase_no",
        "first_tracking_number",
        col("cost").cast("double"),
    )


def address_mismatches(labels: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return labels whose recipient, street and ZIP do not match any line of their order.

    The flags mark which fields differ from the order's first line, ignoring case and extra spaces.
    """
    address_cols = _destination()
    lines = order_lines.where(all_not_null("order_id")).withColumns(address_cols)
    labels = labels.where(all_not_null("order_id")).withColumns(address_cols)
    join_keys = [*ORDER_KEYS, *address_cols]
    unmatched = join_null_safe(
        labels, lines.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    first_lines = first_line_of_order(lines, "row_id", "merchant", *address_cols)
    mismatch_flags = [
        (~col(name).eqNullSafe(col("line")[name])).alias(f"{name}_differs")
        for name in address_cols
    ]
    return join_null_safe(unmatched, first_lines, ORDER_KEYS, "inner").select(
        "tracking_number", *ORDER_KEYS, "line.row_id", "line.merchant", *mismatch_flags
    )


def _destination() -> dict[str, Column]:
    return {
        "recipient": folded("recipient"),
        "address": folded("address1"),
        "zip": zip5("zip"),
    }


def _listed_files(manifests: DataFrame) -> DataFrame:
    return manifests.select(*FILE_KEYS).distinct().withColumn("listed", lit(True))
