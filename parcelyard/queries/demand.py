"""Queries for SKU demand analysis and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.analytics import demand
from parcelyard.functions.dates import is_on_days
from parcelyard.models.forecast import forecast_units
from parcelyard.models.predictor import first_held_out_day, train_test_split_by_day
from parcelyard.operators.totals import units_by_sku
from parcelyard.queries.orders import CLEAN_ORDER_LINES_SQL
from parcelyard.queries.totals import UNITS_BY_SKU_SQL, UNITS_SQL
from parcelyard.scratch import staged
from parcelyard.sinks.tables import distinct_days
from parcelyard.warehouse import Warehouse


def sku_rolling_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily and rolling seven-day demand per SKU, for restocking."""
    warehouse = Warehouse(spark, tables)
    sales = staged(units_by_sku(warehouse.lines_with("sku")))
    # Only days with no SKUs require reading all columns to determine whether they have order lines.
    no_sku_days = distinct_days(
        warehouse.order_lines.select("batch_date").subtract(sales.select("batch_date"))
    )
    no_sku_lines = warehouse.lines.where(is_on_days(no_sku_days))
    return demand.rolling_demand(
        sales, sales.select("batch_date").union(no_sku_lines.select("batch_date"))
    )


SKU_ROLLING_DEMAND_SQL = f"""
    WITH sold AS ({UNITS_BY_SKU_SQL}),
    days AS (
        SELECT sku,
            unnest((SELECT list(DISTINCT batch_date) FROM ({CLEAN_ORDER_LINES_SQL}))) AS day
        FROM (SELECT DISTINCT sku FROM sold))
    SELECT sku, day AS batch_date,
        coalesce(sum(sold.units) FILTER (day = sold.batch_date), 0)::BIGINT AS units,
        coalesce(sum(sold.units) FILTER (day - sold.batch_date BETWEEN 0 AND 6), 0)::BIGINT
            AS units_7d,
        coalesce(sum(sold.units) FILTER (day - sold.batch_date BETWEEN 7 AND 13), 0)::BIGINT
            AS units_prior_7d,
        if(units_prior_7d > 0, units_7d / units_prior_7d, NULL) AS growth
    FROM days JOIN sold USING (sku) GROUP BY 1, 2
"""


def top_skus_per_merchant(spark: SparkSession, tables: str) -> DataFrame:
    """Return each merchant's three best-selling SKUs per week, to stock nearest the packing station."""
    return demand.top_skus(Warehouse(spark, tables).lines_with("sku"))


TOP_SKUS_PER_MERCHANT_SQL = f"""
    SELECT merchant, week_start, row_number() OVER (week ORDER BY units DESC, sku)::INT AS position,
        sku, units, if(sum(units) OVER week > 0, units / sum(units) OVER week, NULL) AS share
    FROM (
        SELECT merchant, date_trunc('week', batch_date)::DATE AS week_start, sku, {UNITS_SQL}
        FROM ({CLEAN_ORDER_LINES_SQL}) WHERE sku IS NOT NULL GROUP BY ALL)
    WINDOW week AS (PARTITION BY merchant, week_start) QUALIFY position <= 3
"""


def bundle_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Find SKU pairs that are ordered together, as candidates for catalog bundles."""
    warehouse = Warehouse(spark, tables)
    return demand.bundle_candidates(
        warehouse.lines_with("order_id", "sku"), warehouse.sku_catalog
    )


BUNDLE_CANDIDATES_SQL = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY sku) AS orders
        FROM (
            SELECT DISTINCT (batch_date, merchant, order_id) AS basket, sku
            FROM ({CLEAN_ORDER_LINES_SQL}) WHERE order_id IS NOT NULL AND sku IS NOT NULL))
    SELECT *,
        orders_both * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift,
        EXISTS (FROM sku_catalog WHERE sku IN (sku_a || ' ' || sku_b, sku_b || ' ' || sku_a))
            AS in_catalog
    FROM (
        SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both,
            a.orders AS orders_a, b.orders AS orders_b
        FROM items a JOIN items b ON a.basket = b.basket AND a.sku < b.sku GROUP BY ALL)
    WHERE orders_both >= 2
"""


def forecast_sku_units(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast daily units per SKU for the held-out final week and return them with the actuals."""
    warehouse = Warehouse(spark, tables)
    holdout_start = first_held_out_day(warehouse.order_lines)
    train_lines, test_lines = train_test_split_by_day(
        warehouse.lines_with("sku"), holdout_start
    )
    forecast_with_actuals = forecast_units(train_lines, holdout_start).join(
        units_by_sku(test_lines), ["sku", "batch_date"], "left"
    )
    return forecast_with_actuals.fillna(0, ["units"]).select(
        "sku", "batch_date", "units", "forecast"
    )
