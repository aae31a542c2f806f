"""Cost allocation and billing reports. Each label is counted once, and all totals are integer cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    call_function,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    size,
    when,
)

from parcelyard.functions import pricing
from parcelyard.functions.dates import week_start
from parcelyard.functions.pricing import cents
from parcelyard.functions.text import or_unknown
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.groups import Groups, apply_per_group
from parcelyard.operators.labels import PURCHASED, REFUNDED
from parcelyard.operators.totals import total
from parcelyard.profiles import ORDER_KEYS, SHEET_KEYS
from parcelyard.rules import RuleLists


def order_postage(returned_labels: DataFrame) -> DataFrame:
    """Sum postage per order as ``order_cents``, using the highest cost of each distinct label."""
    return (
        returned_labels.where(all_not_null("order_id", "tracking_number"))
        .groupBy(*ORDER_KEYS, "broker", "tracking_number")
        .agg(F.max("cost").alias("cost"))
        .groupBy(*ORDER_KEYS)
        .agg(total(cents(col("cost"))).alias("order_cents"))
    )


def allocate_costs(
    lines: DataFrame, returned_labels: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Allocate each order's postage to its lines by quantity, as ``line_cents`` that sum to the exact total.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the largest
    remainders. Lines without an order id or labels get null. Pass the raw rows as ``sized_like`` for
    a cheaper size estimate.
    """
    weight = greatest("quantity", lit(1))

    def allocate_to_lines(df: DataFrame, orders: Groups) -> DataFrame:
        df = orders.beside(df, order_postage(returned_labels))
        df = orders.total(df, "order_weight", F.sum(weight))
        df = df.withColumns(
            _share_and_remainder(col("order_cents"), weight, col("order_weight"))
        )
        df = orders.number(df, "rank", [desc("remainder"), asc("row_id")])
        df = orders.total(df, "shared_out", F.sum("share"))
        gets_extra_cent = col("rank") <= col("order_cents") - col("shared_out")
        return df.withColumn(
            "line_cents", col("share") + gets_extra_cent.cast("bigint")
        )

    lines = lines.select("row_id", *SHEET_KEYS, "order_id", "sku", "quantity")
    allocated = apply_per_group(lines, ORDER_KEYS, allocate_to_lines, sized_like)
    return allocated.select(*lines.columns, "order_cents", "line_cents")


def _share_and_remainder(
    amount: Column, weight: Column, total_weight: Column
) -> dict[str, Column]:
    """Return ``amount * weight / total_weight`` rounded down, along with the remainder.

    The product can overflow 64 bits. Decimal arithmetic is slow, so single-line orders skip it.
    """
    numerator = amount.cast("decimal(19,0)") * weight
    remainder = pmod(numerator, total_weight)
    share = call_function("div", numerator - remainder, total_weight)
    return {
        "share": when(weight == total_weight, amount).otherwise(share),
        "remainder": when(weight == total_weight, 0).otherwise(
            remainder.cast("bigint")
        ),
    }


def weekly_charges(allocated: DataFrame, rules: RuleLists) -> DataFrame:
    """Aggregate postage and handling by merchant and week. Handling is charged once per labelled line."""
    line_charges = pricing.with_unit_surcharge(allocated, rules)
    line_charges = line_charges.withColumn(
        "handling", when(all_not_null("line_cents"), cents(col("handling")))
    )
    return line_charges.groupBy(
        "merchant", week_start("batch_date").alias("week_start")
    ).agg(
        count("*").alias("lines"),
        count("line_cents").alias("billed_lines"),
        total("line_cents").alias("postage_cents"),
        total("handling").alias("surcharge_cents"),
        (total("line_cents") + total("handling")).alias("total_cents"),
    )


def with_running_total(charges: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("merchant").orderBy("week_start")
    return charges.withColumn(
        "running_cents", F.sum("total_cents").over(cumulative_window)
    )


def special_broker_bill(special_feed: DataFrame, rules: RuleLists) -> DataFrame:
    """Compute the daily cost of the special broker's distinct labels under tiered and flat pricing."""
    labels = (
        pricing.with_tiered_tariff(special_feed, rules)
        .groupBy("batch_date", "tracking_number")
        .agg(count("*").alias("rows"), F.max("price").alias("price"))
    )
    price = when(all_not_null("tracking_number"), col("price"))
    return labels.groupBy("batch_date").agg(
        F.sum("rows").alias("feed_rows"),
        count_if(price == pricing.LOW_TIER_PRICE).alias("cheap_labels"),
        count_if(price == pricing.STANDARD_PRICE).alias("standard_labels"),
        count_if(price == pricing.HIGH_TIER_PRICE).alias("dear_labels"),
        total(cents(price)).alias("tiered_cents"),
        (count(price) * cents(pricing.flat_tariff())).alias("flat_cents"),
    )


def spend_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over the latest labels: purchase and refund counts and totals in cents."""
    is_purchased = col("status") == PURCHASED
    is_refunded = col("status") == REFUNDED
    return {
        "labels": count_if(is_purchased),
        "spend_cents": total(when(is_purchased, cents(col("cost")))),
        "refunds": count_if(is_refunded),
        "refund_cents": total(when(is_refunded, cents(col("cost")))),
    }


def spend_rollup(latest_labels: DataFrame) -> DataFrame:
    """Aggregate postage by week, carrier and service, with subtotals. Rolled-up dimensions are set to ``all``."""
    dimensions = ("week", "carrier", "service")
    metrics = spend_aggregates()
    week = week_start("batch_date").cast("string").alias("week")
    # Pre-aggregate the labels, since a rollup duplicates each row once per grouping set.
    detail = latest_labels.groupBy(
        week, or_unknown("carrier"), or_unknown("service")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    sums = [total(name).alias(name) for name in metrics]
    subtotals = detail.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(*sums)
    # Unlike a rollup, a global aggregate returns a grand total row even when there are no labels.
    rollup = subtotals.unionByName(detail.agg(*sums), allowMissingColumns=True)
    depth = size(array_compact(array(*dimensions)))
    return rollup.select(depth.alias("depth"), "*").fillna("all", dimensions)
