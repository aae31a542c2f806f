"""Queries for billing, postage spend and actual carrier prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.analytics import billing, postage, sketches
from parcelyard.operators.labels import get_latest_labels
from parcelyard.plans.statements import write_statements
from parcelyard.queries.orders import CLEAN_ORDER_LINES_SQL
from parcelyard.queries.routing import IS_REMOTE_SQL, on_zip_list_sql
from parcelyard.queries.tracking import (
    CHARGED_LINES_SQL,
    CONFORM_TRACKING_FEEDS_SQL,
    CURRENT_LABELS_SQL,
    LIVE_LABELS_SQL,
)
from parcelyard.scratch import scratch_path
from parcelyard.warehouse import Warehouse


def allocate_label_costs(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate each order's postage across its lines in whole cents, to avoid double-counting labels."""
    warehouse = Warehouse(spark, tables)
    allocated = billing.allocate_costs(
        warehouse.lines, warehouse.returned_labels(), sized_like=warehouse.order_lines
    )
    return allocated.drop("sku", "quantity")


ALLOCATE_LABEL_COSTS_SQL = f"""
    WITH postage AS (
        SELECT batch_date, order_id, sum(cents) AS order_cents
        FROM (
            SELECT batch_date, order_id, coalesce(round(max(cost) * 100), 0)::BIGINT AS cents
            FROM ({CONFORM_TRACKING_FEEDS_SQL}) WHERE tracking_number IS NOT NULL
            GROUP BY batch_date, order_id, broker, tracking_number)
        GROUP BY ALL),
    claims AS (
        SELECT row_id, batch_date, merchant, order_id, order_cents,
            order_cents * if(quantity >= 1, quantity, 1) AS claim,
            sum(if(quantity >= 1, quantity, 1)) OVER (PARTITION BY batch_date, order_id) AS whole,
            (claim % whole + whole) % whole AS remainder, (claim - remainder) // whole AS share
        FROM ({CLEAN_ORDER_LINES_SQL}) LEFT JOIN postage USING (batch_date, order_id))
    SELECT row_id, batch_date, merchant, order_id, order_cents::BIGINT AS order_cents,
        (share + (row_number() OVER (PARTITION BY batch_date, order_id ORDER BY remainder DESC, row_id)
            <= order_cents - sum(share) OVER (PARTITION BY batch_date, order_id))::INT
        )::BIGINT AS line_cents
    FROM claims
"""


def merchant_weekly_statement(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return each merchant's weekly statements for postage and handling."""
    return write_statements(
        Warehouse(spark, tables), scratch_path(spark, "statements")
    ).read()


MERCHANT_WEEKLY_STATEMENT_SQL = f"""
    SELECT *, postage_cents + surcharge_cents AS total_cents,
        (sum(postage_cents + surcharge_cents) OVER (PARTITION BY merchant ORDER BY week_start)
        )::BIGINT AS running_cents
    FROM (
        SELECT merchant, date_trunc('week', batch_date)::DATE AS week_start, count(*) AS lines,
            count(line_cents) AS billed_lines,
            coalesce(sum(line_cents), 0)::BIGINT AS postage_cents,
            coalesce(sum(50 * fees * quantity) FILTER (line_cents IS NOT NULL), 0)::BIGINT
                AS surcharge_cents
        FROM ({CHARGED_LINES_SQL})
        JOIN ({ALLOCATE_LABEL_COSTS_SQL}) USING (row_id, batch_date, merchant) GROUP BY ALL)
"""


def special_broker_bill(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the special broker's expected daily charges under tiered and flat-rate pricing."""
    warehouse = Warehouse(spark, tables)
    return billing.special_broker_bill(warehouse.special_tracking, warehouse.rules)


SPECIAL_BROKER_BILL_SQL = f"""
    SELECT batch_date, sum(copies)::BIGINT AS feed_rows,
        count(*) FILTER (cents = 150) AS cheap_labels,
        count(*) FILTER (cents = 300) AS standard_labels,
        count(*) FILTER (cents = 480) AS dear_labels,
        coalesce(sum(cents), 0)::BIGINT AS tiered_cents, 380 * count(cents) AS flat_cents
    FROM (
        SELECT batch_date, count(*) AS copies,
            if(tracking_number IS NULL, NULL, round(max(cost) * 100))::BIGINT AS cents
        FROM ({CONFORM_TRACKING_FEEDS_SQL}) WHERE broker = '水' GROUP BY batch_date, tracking_number)
    GROUP BY ALL
"""


def label_spend_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up postage spend and refunds by week, carrier and service, with subtotals and a grand total."""
    feed = Warehouse(spark, tables).label_tracking
    return billing.spend_rollup(
        get_latest_labels(feed, "batch_date", "carrier", "service", "status", "cost")
    )


LABEL_SPEND_ROLLUP_SQL = f"""
    SELECT (3 - bit_count(grouping(w, c, s)))::INT AS depth, coalesce(w, 'all') AS week,
        coalesce(c, 'all') AS carrier, coalesce(s, 'all') AS service,
        count(*) FILTER (status = 'Purchased') AS labels,
        coalesce(sum(cost * 100) FILTER (status = 'Purchased'), 0)::BIGINT AS spend_cents,
        count(*) FILTER (status = 'Refunded') AS refunds,
        coalesce(sum(cost * 100) FILTER (status = 'Refunded'), 0)::BIGINT AS refund_cents
    FROM (
        SELECT date_trunc('week', batch_date)::DATE::VARCHAR AS w, status, cost,
            coalesce(carrier, 'unknown') AS c, coalesce(service, 'unknown') AS s
        FROM ({CURRENT_LABELS_SQL}))
    GROUP BY ROLLUP (w, c, s)
"""


def label_cost_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find labels costing over twice the median for comparable parcels, to dispute with the broker."""
    return postage.cost_outliers(
        Warehouse(spark, tables).live_labels(*postage.PRICING_COLUMNS)
    )


PRICED_LABELS_SQL = f"""
    SELECT *, ceil(weight_oz / 16)::BIGINT AS pounds FROM ({LIVE_LABELS_SQL})
    WHERE COLUMNS(['cost', 'carrier', 'service', 'postal_zone', 'weight_oz']) IS NOT NULL
"""
LABEL_COST_OUTLIERS_SQL = f"""
    SELECT tracking_number, carrier, service, postal_zone, pounds, cost::DOUBLE AS cost,
        (quantile_disc(cost, 0.5) OVER alike)::DOUBLE AS median_cost, count(*) OVER alike AS peers
    FROM ({PRICED_LABELS_SQL}) l
    WINDOW alike AS (PARTITION BY carrier, service, postal_zone, pounds)
    QUALIFY peers >= 3 AND l.cost > 2 * quantile_disc(l.cost, 0.5) OVER alike
"""


def carrier_cost_by_remoteness(spark: SparkSession, tables: str) -> DataFrame:
    """Find the cheaper carrier by area type, zone and weight, to check routing against actual prices."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels(*postage.PRICING_COLUMNS, "zip")
    return postage.carrier_costs_by_area(labels, warehouse.surcharge_zips)


CARRIER_COST_BY_REMOTENESS_SQL = f"""
    SELECT area, postal_zone, pounds, usps_labels, ups_labels,
        usps_sum / usps_labels AS usps_mean, ups_sum / ups_labels AS ups_mean,
        ['USPS', 'tie', 'UPS'][2 + sign(usps_sum * ups_labels - ups_sum * usps_labels)] AS cheaper
    FROM (
        SELECT postal_zone, pounds,
            CASE WHEN {on_zip_list_sql("remote_zips")} THEN 'remote'
                WHEN {on_zip_list_sql("das_zips")} THEN 'das' ELSE 'regular' END AS area,
            count(*) FILTER (carrier = 'USPS') AS usps_labels,
            count(*) FILTER (carrier = 'UPS') AS ups_labels,
            sum(cost) FILTER (carrier = 'USPS') AS usps_sum,
            sum(cost) FILTER (carrier = 'UPS') AS ups_sum
        FROM ({PRICED_LABELS_SQL}) WHERE service = 'Ground' AND carrier IN ('USPS', 'UPS')
        GROUP BY 1, 2, 3)
"""


def unlisted_surcharge_zips(spark: SparkSession, tables: str) -> DataFrame:
    """Find ZIP codes likely missing from the surcharge lists, based on actual UPS charges."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels(*postage.PRICING_COLUMNS, "zip")
    return postage.unlisted_surcharge_zips(labels, warehouse.surcharge_zips)


UNLISTED_SURCHARGE_ZIPS_SQL = f"""
    SELECT zip[:5] AS zip5, count(*) AS labels, count(*) FILTER (excess >= 3) AS surcharged,
        (sum(excess * 100) FILTER (excess >= 3))::BIGINT AS excess_cents
    FROM (
        SELECT zip,
            cost - quantile_disc(cost, 0.5) OVER (PARTITION BY service, postal_zone, pounds) AS excess
        FROM ({PRICED_LABELS_SQL})
        WHERE carrier = 'UPS' AND regexp_matches(zip, '^[0-9]{{5}}') AND NOT {IS_REMOTE_SQL})
    GROUP BY 1 HAVING 2 * surcharged > labels
"""


def approx_label_cost_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate label cost quantiles per carrier and service, for quoting shipping fees."""
    return sketches.cost_quantiles(
        Warehouse(spark, tables).live_labels("carrier", "service", "cost")
    )
