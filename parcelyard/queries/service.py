"""Service-level queries for ship-by deadlines, backlogs and delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.analytics import service
from parcelyard.operators.cleaning import clean_orders
from parcelyard.operators.labels import get_first_label_times
from parcelyard.queries.orders import CLEAN_ORDER_LINES_SQL
from parcelyard.queries.tracking import LIVE_LABELS_SQL
from parcelyard.warehouse import Warehouse

LABEL_TIMES_SQL = f"""
    SELECT order_id, min(labelled_at) AS labelled_at
    FROM (
        SELECT order_id, label_created_at AS labelled_at FROM ({LIVE_LABELS_SQL})
        UNION ALL
        SELECT order_id, received_at FROM special_tracking WHERE tracking_number IS NOT NULL)
    GROUP BY ALL
"""


def ship_by_compliance(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines in each sheet that were labelled by their ship-by deadline."""
    warehouse = Warehouse(spark, tables)
    label_times = get_first_label_times(
        warehouse.label_tracking, warehouse.special_tracking
    )
    return service.ship_by_compliance(clean_orders(warehouse.order_lines), label_times)


SHIP_BY_COMPLIANCE_SQL = f"""
    SELECT batch_date, merchant, count(*) FILTER (ship_by IS NULL) AS no_deadline,
        count(ship_by) FILTER (labelled_at IS NULL) AS unlabelled,
        count(*) FILTER (labelled_at <= ship_by) AS on_time,
        count(*) FILTER (labelled_at > ship_by) AS late,
        on_time / nullif(on_time + late + unlabelled, 0) AS on_time_share
    FROM ({CLEAN_ORDER_LINES_SQL}) LEFT JOIN ({LABEL_TIMES_SQL}) USING (order_id) GROUP BY 1, 2
"""


def open_backlog_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Count each merchant's unlabelled orders at the end of each day."""
    warehouse = Warehouse(spark, tables)
    label_times = get_first_label_times(
        warehouse.label_tracking, warehouse.special_tracking
    )
    return service.open_backlog(warehouse.order_lines, label_times)


OPEN_BACKLOG_BY_DAY_SQL = f"""
    WITH orders AS (
        SELECT merchant, min(batch_date) AS opened_on, min(labelled_at)::DATE AS closed_on
        FROM order_lines LEFT JOIN ({LABEL_TIMES_SQL}) USING (order_id)
        WHERE order_id IS NOT NULL GROUP BY merchant, order_id),
    days AS (
        SELECT merchant, unnest((SELECT list(DISTINCT batch_date) FROM order_lines)) AS batch_date
        FROM (SELECT DISTINCT merchant FROM order_lines))
    SELECT merchant, batch_date, count(*) FILTER (opened_on = batch_date) AS opened,
        count(*) FILTER (is_open) AS open_orders,
        min(opened_on) FILTER (is_open) AS oldest_open_date
    FROM (
        SELECT *, opened_on <= batch_date AND coalesce(closed_on > batch_date, true) AS is_open
        FROM days LEFT JOIN orders USING (merchant))
    GROUP BY 1, 2
"""


def delivery_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize transit days and on-time delivery rate by carrier, service and postal zone."""
    route_cols = ("carrier", "service", "postal_zone")
    tracking_cols = (
        "ship_date",
        "estimated_delivery_at",
        "tracking_status",
        "tracking_at",
    )
    return service.delivery_performance(
        Warehouse(spark, tables).live_labels(*route_cols, *tracking_cols)
    )


DELIVERY_PERFORMANCE_SQL = f"""
    SELECT coalesce(carrier, 'unknown') AS carrier, coalesce(service, 'unknown') AS service,
        coalesce(postal_zone, 0) AS postal_zone, count(*) AS labels, count(transit) AS delivered,
        list_sort(list(transit))[(delivered * 50 + 99) // 100] AS median_days,
        list_sort(list(transit))[(delivered * 95 + 99) // 100] AS p95_days,
        avg((tracking_at <= estimated_delivery_at)::INT) FILTER (transit IS NOT NULL)
            AS on_time_share
    FROM (
        SELECT *, if(tracking_status = 'Delivered', tracking_at::DATE - ship_date, NULL)::INT
            AS transit
        FROM ({LIVE_LABELS_SQL}))
    GROUP BY 1, 2, 3
"""


def stalled_parcels(spark: SparkSession, tables: str) -> DataFrame:
    """Find undelivered parcels with no tracking update for 5+ days, and the merchant to notify."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels(
        "batch_date",
        "order_id",
        "carrier",
        "tracking_status",
        "tracking_at",
        "received_at",
    )
    return service.stalled_parcels(labels, warehouse.order_lines)


STALLED_PARCELS_SQL = f"""
    SELECT tracking_number, batch_date, order_id,
        (SELECT arg_min(merchant, row_id) FROM order_lines o
            WHERE o.batch_date = l.batch_date AND o.order_id = l.order_id) AS merchant,
        carrier, tracking_status, tracking_at,
        (received_at::DATE - tracking_at::DATE)::INT AS silent_days
    FROM ({LIVE_LABELS_SQL}) l
    WHERE tracking_status IN ('Not Scanned', 'In Transit') AND silent_days >= 5
"""
