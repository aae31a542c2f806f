"""Queries for routing order lines to lanes, brokers and carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.analytics import lanes
from parcelyard.operators import routing
from parcelyard.profiles import SHEET_KEYS
from parcelyard.queries.orders import CLEAN_ORDER_LINES_SQL
from parcelyard.warehouse import Warehouse


def in_list_sql(value: str, list_name: str) -> str:
    entries_sql = f"SELECT entry FROM rule_lists WHERE list_name = '{list_name}'"
    return f"coalesce({value} IN ({entries_sql}), false)"


def on_zip_list_sql(table: str) -> str:
    return f"coalesce(zip[:5] IN (SELECT zipcode[:5] FROM {table}), false)"


IS_REMOTE_SQL = f"({on_zip_list_sql('remote_zips')} OR {on_zip_list_sql('das_zips')})"

LINES_WITH_LANES_SQL = f"""
    SELECT *,
        CASE WHEN eligible AND if(override_day, marked, by_rule) THEN 'special'
            WHEN signature AND state IN ('AK', 'PR', 'HI') THEN 'priority'
            WHEN remote OR signature THEN 'postal' ELSE 'default' END AS multi_lane,
        CASE WHEN eligible AND (marked OR by_rule) THEN 'special'
            WHEN remote OR signature THEN 'postal' ELSE 'default' END AS single_lane,
        CASE WHEN {in_list_sql("typed_sku", "basic_signature_sku")} THEN 'signature'
            WHEN remote THEN 'postal' ELSE 'default' END AS basic_lane
    FROM (
        SELECT *, {IS_REMOTE_SQL} AS remote,
            {in_list_sql("merchant", "special_merchant")} AS eligible,
            {in_list_sql("sku", "signature_sku")} AS signature,
            {in_list_sql("sku", "always_special_sku")} OR ({in_list_sql("sku", "state_bound_sku")}
                AND coalesce(state IN ('FL', 'AK', 'PR', 'HI'), false)) AS by_rule,
            broker IS NOT DISTINCT FROM '水' AS marked,
            batch_date IN (SELECT batch_date FROM order_lines WHERE has_broker_column)
                AS override_day
        FROM ({CLEAN_ORDER_LINES_SQL})
        JOIN (SELECT row_id, sku AS typed_sku, has_broker_column FROM order_lines) USING (row_id))
"""


def route_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a lane, broker and carrier to each order line using the all-merchant rules."""
    routed_lines = Warehouse(spark, tables).routed_lines()
    return routed_lines.select(
        "row_id", *SHEET_KEYS, "sku", "state", "zip", "lane", "broker", "carrier"
    )


SHARED_ROUTES_SQL = f"""
    SELECT * REPLACE (if(multi_lane = 'special', '水', 'pirateship') AS broker),
        multi_lane AS lane, 'USPS' AS carrier
    FROM ({LINES_WITH_LANES_SQL})
"""
ROUTE_ORDER_LINES_SQL = f"""
    SELECT row_id, batch_date, merchant, sku, state, zip, lane, broker, carrier
    FROM ({SHARED_ROUTES_SQL})
"""


def remote_zip_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Return orders whose ZIP code has a remote-area or delivery-area surcharge."""
    warehouse = Warehouse(spark, tables)
    remote_orders = routing.filter_remote_zip_orders(
        warehouse.order_lines, warehouse.surcharge_zips
    )
    return remote_orders.select(
        "row_id", *SHEET_KEYS, "order_id", "zip", "zip5", "in_remote", "in_das"
    )


REMOTE_ZIP_ORDERS_SQL = f"""
    SELECT row_id, batch_date, merchant, order_id, zip, zip[:5] AS zip5,
        {on_zip_list_sql("remote_zips")} AS in_remote, {on_zip_list_sql("das_zips")} AS in_das
    FROM order_lines WHERE {IS_REMOTE_SQL}
"""


def routing_profile_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Count each merchant's lines by lane assignment across the three routing profiles."""
    warehouse = Warehouse(spark, tables)
    return lanes.compare_profiles(
        warehouse.order_lines,
        warehouse.sku_aliases,
        warehouse.surcharge_zips,
        warehouse.rules,
    )


ROUTING_PROFILE_COMPARISON_SQL = f"""
    SELECT merchant, multi_lane, single_lane, basic_lane, count(*) AS lines,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        count(*) / sum(count(*)) OVER (PARTITION BY merchant) AS share
    FROM ({LINES_WITH_LANES_SQL}) GROUP BY 1, 2, 3, 4
"""


def override_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compare manual overrides with the special-lane rule for each sheet.

    Includes sheets where another merchant's broker column triggered the override.
    """
    warehouse = Warehouse(spark, tables)
    return lanes.override_impact(
        warehouse.order_lines, warehouse.sku_aliases, warehouse.rules
    )


OVERRIDE_IMPACT_SQL = f"""
    SELECT batch_date, merchant, own_column,
        count(*) FILTER (by_rule AND marked) AS rule_and_mark,
        count(*) FILTER (by_rule AND NOT marked) AS rule_only,
        count(*) FILTER (NOT by_rule AND marked) AS mark_only,
        count(*) FILTER (NOT by_rule AND NOT marked) AS neither
    FROM ({LINES_WITH_LANES_SQL}) JOIN (
        SELECT batch_date, merchant, bool_or(has_broker_column) AS own_column
        FROM order_lines GROUP BY ALL) USING (batch_date, merchant)
    WHERE override_day AND eligible GROUP BY ALL
"""
