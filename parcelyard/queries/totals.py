"""Queries for end-of-day shipping totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.operators import totals
from parcelyard.queries.orders import CLEAN_ORDER_LINES_SQL
from parcelyard.queries.routing import SHARED_ROUTES_SQL
from parcelyard.warehouse import Warehouse

UNITS_SQL = "coalesce(sum(quantity), 0)::BIGINT AS units"


def units_by_sku(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the units to pick by day and SKU."""
    return totals.units_by_sku(Warehouse(spark, tables).lines_with("sku"))


UNITS_BY_SKU_SQL = f"""
    SELECT batch_date, sku, {UNITS_SQL}
    FROM ({CLEAN_ORDER_LINES_SQL}) WHERE sku IS NOT NULL GROUP BY ALL
"""


def units_by_merchant_sku(spark: SparkSession, tables: str) -> DataFrame:
    """Sum shipped units by day, merchant and SKU for inventory accounting."""
    return totals.units_by_merchant_sku(Warehouse(spark, tables).lines_with("sku"))


UNITS_BY_MERCHANT_SKU_SQL = f"""
    SELECT batch_date, merchant, sku, {UNITS_SQL}
    FROM ({CLEAN_ORDER_LINES_SQL}) WHERE sku IS NOT NULL GROUP BY ALL
"""


def labels_by_sku_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Count the labels to print by day, SKU and quantity."""
    return totals.labels_by_sku_quantity(
        Warehouse(spark, tables).lines_with("sku", "quantity")
    )


LABELS_BY_SKU_QUANTITY_SQL = f"""
    SELECT batch_date, sku, quantity, count(*) AS labels
    FROM ({CLEAN_ORDER_LINES_SQL}) WHERE sku IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
"""


def total_units(spark: SparkSession, tables: str) -> DataFrame:
    """Sum units by day as a control total for reconciling the pick lists."""
    return totals.total_units(Warehouse(spark, tables).lines)


TOTAL_UNITS_SQL = f"""
    SELECT batch_date, count(*) AS lines, {UNITS_SQL},
        coalesce(sum(quantity) FILTER (sku IS NULL), 0)::BIGINT AS units_without_sku
    FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY ALL
"""


def postal_units_by_broker(spark: SparkSession, tables: str) -> DataFrame:
    """Sum USPS units by day and broker for scheduling pickups."""
    return totals.postal_units_by_broker(Warehouse(spark, tables).routed_lines())


POSTAL_UNITS_BY_BROKER_SQL = f"""
    SELECT batch_date, broker, {UNITS_SQL}
    FROM ({SHARED_ROUTES_SQL}) WHERE carrier IN ('USPS', 'USPS Priority') GROUP BY ALL
"""
