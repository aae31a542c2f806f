"""Queries that expose individual shipping and tracking steps for inspecting a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard.functions import pricing
from parcelyard.operators import packing, routing, tracking, uploads, validation
from parcelyard.operators.cleaning import drop_blank_rows
from parcelyard.profiles import (
    ALL_MERCHANTS,
    PICK_LIST_ONLY,
    SHEET_KEYS,
    SINGLE_MERCHANT,
)
from parcelyard.queries.orders import (
    CLEAN_ORDER_LINES_SQL,
    FILLED_ROWS_SQL,
    VALIDATION_REPORT_SQL,
)
from parcelyard.queries.routing import LINES_WITH_LANES_SQL, in_list_sql
from parcelyard.queries.shipping import LABEL_UPLOAD_BATCHES_SQL, parcels_sql
from parcelyard.queries.tracking import CHARGED_LINES_SQL
from parcelyard.warehouse import Warehouse


def unique_order_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return lines whose order ID is unique within its day and so needs exactly one label."""
    lines = drop_blank_rows(Warehouse(spark, tables).order_lines)
    return validation.filter_unique_order_ids(
        lines.select("row_id", *SHEET_KEYS, "order_id")
    )


UNIQUE_ORDER_IDS_SQL = f"""
    SELECT row_id, batch_date, merchant, order_id FROM ({FILLED_ROWS_SQL})
    QUALIFY count(*) OVER (PARTITION BY batch_date, order_id) = 1
"""


def sheet_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each sheet independently and return the findings to report to its merchant."""
    lines = validation.materialize_validation_input(Warehouse(spark, tables).lines)
    return validation.build_validation_report(lines, PICK_LIST_ONLY)


SHEET_FINDINGS_SQL = VALIDATION_REPORT_SQL.replace(
    "PARTITION BY batch_date,", "PARTITION BY batch_date, merchant,"
)


def remaining_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Return lines that passed validation and need no review before labels are bought."""
    lines = validation.materialize_validation_input(Warehouse(spark, tables).lines)
    valid_lines = routing.exclude_lines(
        lines, validation.build_validation_report(lines)
    )
    return valid_lines.select("row_id", *SHEET_KEYS, "order_id")


REMAINING_ORDERS_SQL = f"""
    SELECT row_id, batch_date, merchant, order_id
    FROM ({FILLED_ROWS_SQL}) ANTI JOIN ({VALIDATION_REPORT_SQL}) USING (row_id)
"""


def routing_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line's lane with the result of every routing condition."""
    warehouse = Warehouse(spark, tables)
    return routing.explain_routing(
        warehouse.lines,
        warehouse.surcharge_zips,
        warehouse.rules,
        warehouse.order_lines,
    )


ROUTING_REASONS_SQL = f"""
    SELECT row_id, batch_date, merchant, eligible AS special_eligible, by_rule AS special_by_rule,
        marked AS marked_by_hand, override_day, signature AS is_signature_sku,
        signature AND coalesce(state IN ('AK', 'PR', 'HI'), false) AS is_priority, remote,
        multi_lane AS lane
    FROM ({LINES_WITH_LANES_SQL})
"""


def sort_for_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a daily packing sequence across merchants, keeping identical parcels together."""
    line_cols = ("row_id", *SHEET_KEYS, "quantity", "sku", "order_time")
    return packing.sort_for_packing(Warehouse(spark, tables).lines.select(*line_cols))


SORT_FOR_PACKING_SQL = f"""
    SELECT row_id, batch_date, merchant, quantity, sku, order_time,
        row_number() OVER (PARTITION BY batch_date
            ORDER BY quantity NULLS LAST, sku NULLS LAST, order_time NULLS LAST, row_id) AS seq
    FROM ({CLEAN_ORDER_LINES_SQL})
"""


def join_sku_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each line with its item label, plus weight and dimensions from the SKU catalog."""
    warehouse = Warehouse(spark, tables)
    measure_cols = [
        col(name).cast("double") for name in ("pounds", *uploads.DIMENSIONS)
    ]
    parcels = uploads.with_parcel_columns(warehouse.lines, warehouse.sku_catalog)
    return parcels.select("row_id", "sku", "quantity", "item_label", *measure_cols)


JOIN_SKU_CATALOG_SQL = f"""
    SELECT row_id, sku, quantity, item_label, pounds, length, width, height
    FROM ({parcels_sql(CLEAN_ORDER_LINES_SQL)})
"""


def label_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label upload batches and their expected tracking files, without writing them."""
    warehouse = Warehouse(spark, tables)
    upload_rows = uploads.build_label_upload(
        warehouse.routed_lines(),
        warehouse.sku_catalog,
        warehouse.store_aliases,
        ALL_MERCHANTS,
    )
    return uploads.build_label_batches(upload_rows, ALL_MERCHANTS)


LABEL_BATCHES_SQL = f"""
    SELECT DISTINCT batch_date, country, carrier, item_label,
        concat_ws('_', strftime(batch_date, '%Y_%m_%d'), item_label, carrier, country)
            || ' - Tracking Numbers.xlsx' AS file_name
    FROM ({LABEL_UPLOAD_BATCHES_SQL})
"""


def manifest_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """Return tracking rows for single-merchant runs, filtered by each merchant's own manifest."""
    warehouse = Warehouse(spark, tables)
    matched_labels = tracking.filter_labels_by_manifest(
        warehouse.label_tracking, warehouse.manifests, SINGLE_MERCHANT
    )
    return matched_labels.select(
        "feed_row_id", *SHEET_KEYS, "file_name", "order_id", "tracking_number"
    )


MANIFEST_TRACKING_SQL = """
    SELECT feed_row_id, batch_date, merchant, file_name, order_id, tracking_number
    FROM label_tracking SEMI JOIN manifests USING (batch_date, merchant, file_name)
"""


def handling_surcharges(spark: SparkSession, tables: str) -> DataFrame:
    """Return lines that incur a handling surcharge, with both the flat and per-unit fees."""
    warehouse = Warehouse(spark, tables)
    merchant, sku, quantity = map(col, ("merchant", "sku", "quantity"))
    fees = pricing.with_unit_surcharge(
        warehouse.lines_with("sku"), warehouse.rules
    ).select(
        "row_id",
        *SHEET_KEYS,
        sku,
        quantity,
        pricing.flat_surcharge(merchant, sku, warehouse.rules)
        .cast("double")
        .alias("flat_surcharge"),
        col("handling").cast("double").alias("unit_surcharge"),
    )
    return fees.where("flat_surcharge != 0 OR unit_surcharge IS DISTINCT FROM 0")


_FEES_SQL = f"""
    SELECT row_id, batch_date, merchant, sku, quantity,
        if({in_list_sql("merchant", "surcharge_merchant")}
            AND {in_list_sql("sku", "signature_sku")}, 0.5, 0)::DOUBLE AS flat_surcharge,
        if(fees > 0, 0.5 * fees * quantity, 0)::DOUBLE AS unit_surcharge
    FROM ({CHARGED_LINES_SQL})
"""
HANDLING_SURCHARGES_SQL = f"""
    SELECT * FROM ({_FEES_SQL}) WHERE flat_surcharge > 0 OR coalesce(unit_surcharge <> 0, true)
"""
