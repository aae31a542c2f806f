"""Queries for shipping runs and their output files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard.operators.joins import join_null_safe
from parcelyard.operators.uploads import DIMENSIONS, reply_name
from parcelyard.plans import broker_uploads
from parcelyard.plans.reruns import reship_corrected_days, summarize_upload_files
from parcelyard.plans.shipping import ship
from parcelyard.plans.shipping_files import read_output_manifests
from parcelyard.profiles import (
    ALL_MERCHANTS,
    PICK_LIST_ONLY,
    SHEET_KEYS,
    SINGLE_MERCHANT,
    Profile,
)
from parcelyard.queries.orders import LATEST_SHEETS_SQL
from parcelyard.queries.routing import LINES_WITH_LANES_SQL, SHARED_ROUTES_SQL
from parcelyard.schemas import SPECIAL_UPLOAD_HEADERS
from parcelyard.scratch import scratch_path
from parcelyard.warehouse import Warehouse

PICK_ORDER_SQL = """
    list_position(['special', 'signature', 'priority', 'postal', 'default'], lane),
    quantity NULLS LAST, sku NULLS LAST, order_time NULLS LAST, row_id, merchant
"""


def _build_pick_lists(
    spark: SparkSession, tables: str, profile: Profile, *time_cols: str
) -> DataFrame:
    output = ship(Warehouse(spark, tables), scratch_path(spark, "shipping"), profile)
    line_cols = ("order_id", "sku", "quantity", *time_cols)
    route_cols = ("lane", "broker", "carrier", "tracking_no")
    return output.read().select(
        "row_id", *SHEET_KEYS, "pick_seq", *line_cols, *route_cols
    )


def _pick_lists_sql(routes_sql: str, *time_cols: str) -> str:
    return f"""
        SELECT row_id, batch_date, merchant,
            row_number() OVER (PARTITION BY batch_date, merchant ORDER BY {PICK_ORDER_SQL})
                AS pick_seq,
            {", ".join(("order_id", "sku", "quantity", *time_cols))},
            lane, broker, carrier, '' AS tracking_no
        FROM ({routes_sql})
    """


def _measures() -> list[Column]:
    return [col(name).cast("double") for name in ("pounds", *DIMENSIONS)]


def parcels_sql(lines_sql: str) -> str:
    return f"""
        SELECT r.*, if(quantity >= 2, sku || ' x' || quantity, sku) AS item_label,
            (quantity * weight)::DOUBLE AS pounds,
            if(quantity >= 2, NULL, length)::DOUBLE AS length,
            if(quantity >= 2, NULL, width)::DOUBLE AS width,
            if(quantity >= 2, NULL, height)::DOUBLE AS height
        FROM ({lines_sql}) r LEFT JOIN sku_catalog USING (sku)
    """


def ship_all_merchants(spark: SparkSession, tables: str) -> DataFrame:
    """Run shipping for all merchants in one batch per day and return the pick lists."""
    return _build_pick_lists(spark, tables, ALL_MERCHANTS, "order_time")


SHIP_ALL_MERCHANTS_SQL = _pick_lists_sql(SHARED_ROUTES_SQL, "order_time")


def ship_single_merchant(spark: SparkSession, tables: str) -> DataFrame:
    """Run shipping per sheet, with separate uploads and manifests, and return the pick lists."""
    return _build_pick_lists(spark, tables, SINGLE_MERCHANT)


SINGLE_ROUTES_SQL = f"""
    SELECT * REPLACE (if(single_lane = 'special', '水', 'pirateship') AS broker),
        single_lane AS lane, if(single_lane = 'default', 'ups', 'USPS') AS carrier
    FROM ({LINES_WITH_LANES_SQL})
"""
SHIP_SINGLE_MERCHANT_SQL = _pick_lists_sql(SINGLE_ROUTES_SQL)


def ship_basic_pick_list(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each sheet, assign carriers and sort lines for packing, without buying labels."""
    return _build_pick_lists(spark, tables, PICK_LIST_ONLY, "order_time", "ship_by")


BASIC_ROUTES_SQL = f"""
    SELECT * REPLACE (typed_sku AS sku),
        basic_lane AS lane, if(basic_lane = 'default', 'UPS', 'USPS') AS carrier
    FROM ({LINES_WITH_LANES_SQL})
"""
SHIP_BASIC_PICK_LIST_SQL = _pick_lists_sql(BASIC_ROUTES_SQL, "order_time", "ship_by")


def special_upload_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write each day's order file for the special broker, and return its rows."""
    output_dir = scratch_path(spark, "special-uploads")
    upload_rows = broker_uploads.write_special_uploads(
        Warehouse(spark, tables), output_dir
    ).read()
    upload_rows = upload_rows.withColumn("weight", col("weight").cast("double"))
    return upload_rows.select("batch_date", "seq", *SPECIAL_UPLOAD_HEADERS)


SPECIAL_UPLOAD_FILES_SQL = f"""
    SELECT batch_date, row_number() OVER (PARTITION BY batch_date ORDER BY {PICK_ORDER_SQL}) AS seq,
        recipient AS name, address1 AS address, address2, city, zip AS postal_code,
        state AS abbreviation, pounds AS weight, '' AS phone_num1, order_id AS order_num,
        item_label AS item_sku, '' AS item_sku2
    FROM ({parcels_sql(SHARED_ROUTES_SQL)}) WHERE lane = 'special'
"""


def label_upload_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Write the label broker's uploads by day, country, carrier and item, and return their rows."""
    output_dir = scratch_path(spark, "label-uploads")
    upload_rows = broker_uploads.write_label_uploads(
        Warehouse(spark, tables), output_dir
    ).read()
    batch_keys = ("batch_date", "country", "carrier", "item_label")
    recipient_cols = (
        "email",
        "recipient",
        "address1",
        "address2",
        "city",
        "state",
        "zip",
    )
    return upload_rows.select(
        "row_id",
        *batch_keys,
        "seq",
        *recipient_cols,
        "order_id",
        "rubber_stamp",
        *_measures(),
        "merchant",
    )


LABEL_UPLOAD_BATCHES_SQL = f"""
    SELECT row_id, batch_date, country, carrier, item_label,
        row_number() OVER (
            PARTITION BY batch_date, country, carrier, item_label ORDER BY {PICK_ORDER_SQL}) AS seq,
        '' AS email, recipient, address1, address2, city, state, zip, order_id,
        upper(coalesce(
            (SELECT short_name FROM store_aliases WHERE spelling = store),
            (SELECT short_name FROM store_aliases WHERE any_case AND spelling = upper(store)),
            store)) || ' ' || item_label AS rubber_stamp,
        pounds, length, width, height, merchant
    FROM (
        SELECT *, if(state IN (
            'AB', 'BC', 'MB', 'NB', 'NL', 'NS', 'NT', 'NU', 'ON', 'PE', 'QC', 'SK', 'YT'),
            'CA', 'US') AS country
        FROM ({parcels_sql(SHARED_ROUTES_SQL)}) WHERE lane <> 'special' AND sku IS NOT NULL)
"""


def single_label_upload_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Write per-merchant uploads and manifests; return each row with its expected tracking file."""
    output_dir = scratch_path(spark, "label-uploads")
    output = broker_uploads.write_label_uploads(
        Warehouse(spark, tables), output_dir, SINGLE_MERCHANT
    )
    manifests = read_output_manifests(output).toDF(
        *SHEET_KEYS, "manifest_line", "reply_name"
    )
    batch_keys = (*SHEET_KEYS, "carrier", "item_label")
    line_cols = ("order_id", "recipient", "zip", "country")
    reply_name_col = reply_name(SINGLE_MERCHANT).alias("reply_name")
    upload_rows = output.read().select(
        "row_id", *batch_keys, "seq", *line_cols, *_measures(), reply_name_col
    )
    return join_null_safe(upload_rows, manifests, [*SHEET_KEYS, "reply_name"])


SINGLE_LABEL_UPLOAD_BATCHES_SQL = f"""
    SELECT row_id, batch_date, merchant, carrier, item_label,
        row_number() OVER (
            PARTITION BY batch_date, merchant, carrier, item_label ORDER BY {PICK_ORDER_SQL}) AS seq,
        order_id, recipient, zip, 'US' AS country, pounds, length, width, height,
        concat_ws('_', strftime(batch_date, '%Y_%m_%d'), merchant, item_label, carrier)
            || ' - Tracking Numbers.xlsx' AS reply_name,
        dense_rank() OVER (PARTITION BY batch_date, merchant ORDER BY carrier, item_label)
            AS manifest_line
    FROM ({parcels_sql(SINGLE_ROUTES_SQL)}) WHERE lane <> 'special' AND sku IS NOT NULL
"""


def tracking_manifests(spark: SparkSession, tables: str) -> DataFrame:
    """Write the daily manifests of expected tracking files and read them back."""
    output_dir = scratch_path(spark, "manifests")
    return read_output_manifests(
        broker_uploads.write_manifests(Warehouse(spark, tables), output_dir)
    )


TRACKING_MANIFESTS_SQL = f"""
    SELECT batch_date,
        row_number() OVER (PARTITION BY batch_date ORDER BY country, carrier, item_label) AS line_no,
        concat_ws('_', strftime(batch_date, '%Y_%m_%d'), item_label, carrier, country)
            || ' - Tracking Numbers.xlsx' AS file_name
    FROM (SELECT DISTINCT batch_date, country, carrier, item_label FROM ({LABEL_UPLOAD_BATCHES_SQL}))
"""


def reship_resent_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Run shipping for all days, reprocess the corrected ones and summarize the upload files."""
    warehouse = Warehouse(spark, tables)
    output = ship(warehouse, scratch_path(spark, "shipping"))
    reship_corrected_days(warehouse, output.folder)
    return summarize_upload_files(output)


RESHIP_RESENT_SHEETS_SQL = f"""
    WITH corrected AS ({LATEST_SHEETS_SQL})
    SELECT batch_date, country, carrier, item_label, count(*) AS lines,
        count(DISTINCT merchant) AS merchants, sum(pounds::DECIMAL(21, 3))::DOUBLE AS pounds
    FROM (WITH order_lines AS (FROM corrected) {LABEL_UPLOAD_BATCHES_SQL}) GROUP BY ALL
"""
