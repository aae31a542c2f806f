"""Derive each label's latest known state from tracking files that are downloaded repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct, when

from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.joins import broadcast_if_small, key_hash
from parcelyard.scratch import staged

PURCHASED = "Purchased"
REFUNDED = "Refunded"
FAILED = "Error"
DELIVERED = "Delivered"


def get_latest_labels(
    label_feed: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return ``columns`` from the latest record for each tracking number, including null values.

    ``aggregates`` are computed over all records for the tracking number. Only the requested columns
    are shuffled, and each task emits one row per tracking number, however often it was exported.
    """
    latest_record = max_by(struct(*columns), struct("received_at", "feed_row_id"))
    return (
        label_feed.where(all_not_null("tracking_number"))
        .groupBy(key_hash(["tracking_number"]), "tracking_number")
        .agg(
            latest_record.alias("_newest"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("tracking_number", "_newest.*", *aggregates)
    )


def live_labels(label_feed: DataFrame, *columns: str) -> DataFrame:
    """Return labels whose latest status is purchased, excluding refunded and failed labels."""
    labels = get_latest_labels(label_feed, "status", *columns)
    return labels.where(col("status") == PURCHASED).drop("status")


def find_failed_orders(label_feed: DataFrame, special_feed: DataFrame) -> DataFrame:
    """Return each day's order IDs left without a label, with ``reason`` set to ``rejected`` or ``refunded``.

    A label purchased from either broker on any day resolves the failure. The small result is
    materialized so that order lines can be joined to it without a shuffle.
    """
    attempt_columns = ("batch_date", "order_id", "status")
    attempts = get_latest_labels(label_feed, *attempt_columns).select(*attempt_columns)
    attempts = attempts.union(
        label_feed.where(isnull("tracking_number")).select(*attempt_columns)
    )
    special_labels = special_feed.where(all_not_null("tracking_number")).select(
        "batch_date", "order_id", lit(PURCHASED)
    )
    outcomes = (
        attempts.union(special_labels)
        .where(
            all_not_null("order_id") & col("status").isin(PURCHASED, REFUNDED, FAILED)
        )
        .groupBy("batch_date", "order_id")
        .agg(
            *(
                bool_or(col("status") == status).alias(status)
                for status in (PURCHASED, REFUNDED)
            )
        )
    )
    # Window partitions stay small: each order ID has one row per day, regardless of attempt count.
    outcomes = outcomes.withColumn(
        "settled", bool_or(PURCHASED).over(Window.partitionBy("order_id"))
    )
    reason = when(col(REFUNDED), "refunded").otherwise("rejected")
    failed_orders = outcomes.where(~col("settled")).select(
        "batch_date", "order_id", reason.alias("reason")
    )
    return broadcast_if_small(staged(failed_orders))


def get_first_label_times(label_feed: DataFrame, special_feed: DataFrame) -> DataFrame:
    """Return ``labelled_at``, the time of each order ID's earliest live label from either broker.

    The special broker provides no purchase timestamp, so the file's arrival time is used instead.
    """
    purchase_times = live_labels(label_feed, "order_id", "label_created_at").select(
        "order_id", col("label_created_at").alias("labelled_at")
    )
    special_times = special_feed.where(all_not_null("tracking_number")).select(
        "order_id", col("received_at").alias("labelled_at")
    )
    label_times = purchase_times.unionByName(special_times).where(
        all_not_null("order_id", "labelled_at")
    )
    return label_times.groupBy("order_id").agg(
        F.min("labelled_at").alias("labelled_at")
    )
