"""Service-level metrics for label turnaround and parcel delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from parcelyard.analytics.orders import first_line_of_order
from parcelyard.functions.dates import days_between
from parcelyard.functions.text import or_unknown
from parcelyard.operators.calendar import with_calendar
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.joins import join_null_safe
from parcelyard.operators.labels import DELIVERED
from parcelyard.operators.percentiles import exact_percentiles
from parcelyard.operators.totals import total
from parcelyard.profiles import ORDER_KEYS, SHEET_KEYS

UNDELIVERED_STATUSES = ("Not Scanned", "In Transit")
STALLED_AFTER_DAYS = 5


def ship_by_compliance(lines: DataFrame, label_times: DataFrame) -> DataFrame:
    """Count lines per sheet by ship-by status: no deadline, unlabelled, on time or late."""
    ship_by = col("ship_by")
    labelled_at = col("labelled_at")
    on_time_count = count_if(labelled_at <= ship_by)
    return (
        join_null_safe(lines, label_times, ["order_id"])
        .groupBy(*SHEET_KEYS)
        .agg(
            count_if(ship_by.isNull()).alias("no_deadline"),
            count_if(ship_by.isNotNull() & labelled_at.isNull()).alias("unlabelled"),
            on_time_count.alias("on_time"),
            count_if(labelled_at > ship_by).alias("late"),
            try_divide(on_time_count, count(ship_by)).alias("on_time_share"),
        )
    )


def open_backlog(order_lines: DataFrame, label_times: DataFrame) -> DataFrame:
    """Count newly opened and still unlabelled orders per merchant and shipping day.

    Orders are pre-aggregated by open and close date, so only the counts are exploded across the
    calendar rather than individual orders.
    """
    orders = (
        order_lines.where(all_not_null("order_id"))
        .groupBy("merchant", "order_id")
        .agg(F.min("batch_date").alias("opened_on"))
    )
    intervals = (
        join_null_safe(orders, label_times, ["order_id"])
        .groupBy(
            "merchant", "opened_on", col("labelled_at").cast("date").alias("closed_on")
        )
        .agg(count("*").alias("orders"))
    )
    # Add a placeholder row per merchant so days with no activity still appear in the report.
    intervals = intervals.unionByName(
        order_lines.select("merchant").distinct(), allowMissingColumns=True
    )
    day = col("batch_date")
    opened_on = col("opened_on")
    closed_on = col("closed_on")
    is_open = (opened_on <= day) & (closed_on.isNull() | (day < closed_on))
    interval_days = with_calendar(intervals, order_lines).withColumn(
        "batch_date", explode("calendar")
    )
    return (
        interval_days.where(opened_on.isNull() | (day == opened_on) | is_open)
        .groupBy("merchant", "batch_date")
        .agg(
            total(when(day == opened_on, col("orders"))).alias("opened"),
            total(when(is_open, col("orders"))).alias("open_orders"),
            F.min(when(is_open, opened_on)).alias("oldest_open_date"),
        )
    )


def with_transit_days(labels: DataFrame) -> DataFrame:
    """Add ``transit_days``: calendar days from shipment to delivery, or null if delivery is unconfirmed."""
    is_delivered = col("tracking_status") == DELIVERED
    return labels.withColumn(
        "transit_days", when(is_delivered, days_between("ship_date", "tracking_at"))
    )


def delivery_performance(labels: DataFrame) -> DataFrame:
    """Compute exact transit-time percentiles and the on-time rate per carrier, service and zone."""
    route_keys = ["carrier", "service", "postal_zone"]
    parcels = with_transit_days(labels).withColumns(
        {
            "carrier": or_unknown("carrier"),
            "service": or_unknown("service"),
            "postal_zone": coalesce("postal_zone", lit(0)),
        }
    )
    is_on_time = when(
        all_not_null("transit_days"), col("tracking_at") <= col("estimated_delivery_at")
    )
    route_stats = parcels.groupBy(*route_keys).agg(
        count("*").alias("labels"), avg(is_on_time.cast("int")).alias("on_time_share")
    )
    percentiles = exact_percentiles(
        parcels, route_keys, "transit_days", "delivered", median_days=50, p95_days=95
    )
    return (
        route_stats.join(percentiles, route_keys, "left")
        .fillna(0, ["delivered"])
        .select(
            *route_keys,
            "labels",
            "delivered",
            "median_days",
            "p95_days",
            "on_time_share",
        )
    )


def stalled_parcels(labels: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return undelivered parcels whose last scan was stale at the latest download, with their merchant."""
    stalled = labels.withColumn(
        "silent_days", days_between("tracking_at", "received_at")
    ).where(
        col("tracking_status").isin(*UNDELIVERED_STATUSES)
        & (col("silent_days") >= STALLED_AFTER_DAYS)
    )
    order_merchants = first_line_of_order(order_lines, "merchant")
    return join_null_safe(stalled, order_merchants, ORDER_KEYS).select(
        "tracking_number",
        *ORDER_KEYS,
        "line.merchant",
        "carrier",
        "tracking_status",
        "tracking_at",
        "silent_days",
    )
