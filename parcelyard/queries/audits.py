"""Reconciliation queries across orders, the catalog, manifests and returned labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard.analytics import catalog, reconciliation
from parcelyard.operators.revisions import get_superseded_rows
from parcelyard.plans.catalog_store import catalog_table, insert_missing_skus
from parcelyard.queries.orders import (
    BOTH_FEEDS_SQL,
    CLEAN_ORDER_LINES_SQL,
    normalize_text_sql,
)
from parcelyard.queries.tracking import (
    CONFORM_TRACKING_FEEDS_SQL,
    LIVE_LABELS_SQL,
    TRACK_ALL_MERCHANTS_SQL,
)
from parcelyard.scratch import scratch_path, staged
from parcelyard.warehouse import Warehouse


def manifest_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile expected and received tracking files, including those the tracking run skips."""
    warehouse = Warehouse(spark, tables)
    return reconciliation.reconcile_manifests(
        warehouse.manifests, warehouse.label_tracking
    )


MANIFEST_RECONCILIATION_SQL = """
    SELECT batch_date, file_name,
        CASE WHEN count(feed_row_id) = 0 THEN 'missing'
            WHEN count(m.file_name) = 0 THEN 'unlisted' ELSE 'received' END AS file_state,
        count(feed_row_id) AS feed_rows, count(DISTINCT tracking_number) AS labels,
        min(received_at::DATE - batch_date)::INT AS days_late
    FROM manifests m FULL JOIN label_tracking USING (batch_date, file_name) GROUP BY 1, 2
"""


def untracked_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Find order lines with no tracking number after the tracking run, with the likely reason."""
    warehouse = Warehouse(spark, tables)
    return reconciliation.untracked_lines(
        warehouse.lines,
        warehouse.label_tracking,
        warehouse.special_tracking,
        warehouse.manifests,
    )


UNTRACKED_ORDER_LINES_SQL = f"""
    WITH feeds AS ({BOTH_FEEDS_SQL})
    SELECT row_id, l.batch_date, merchant, l.order_id, sku,
        CASE WHEN l.order_id IS NULL THEN 'no_order_id'
            WHEN count(tracking_number) FILTER (f.batch_date = l.batch_date) > 0 THEN 'unlisted_file'
            WHEN count(tracking_number) > 0 THEN 'other_day'
            WHEN bool_or(f.batch_date = l.batch_date) THEN 'rejected' ELSE 'no_label' END AS reason
    FROM ({CLEAN_ORDER_LINES_SQL}) l LEFT JOIN feeds f ON f.order_id = l.order_id
    WHERE row_id NOT IN (SELECT row_id FROM ({TRACK_ALL_MERCHANTS_SQL}) WHERE trk_number IS NOT NULL)
    GROUP BY 1, 2, 3, 4, 5
"""


def orphan_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Find paid labels with no matching order on their batch date, with the likely earlier order date."""
    warehouse = Warehouse(spark, tables)
    return reconciliation.orphan_labels(
        warehouse.returned_labels(), warehouse.order_lines
    )


ORPHAN_LABELS_SQL = f"""
    SELECT f.*, o.batch_date AS order_date, o.merchant AS order_merchant
    FROM (
        SELECT batch_date, broker, tracking_number, order_id, max(cost) AS cost
        FROM ({CONFORM_TRACKING_FEEDS_SQL}) ANTI JOIN order_lines USING (batch_date, order_id)
        WHERE tracking_number IS NOT NULL GROUP BY ALL) f
    LEFT JOIN order_lines o ON o.order_id = f.order_id AND o.batch_date < f.batch_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f.batch_date, f.broker, tracking_number, f.order_id
        ORDER BY o.batch_date DESC, row_id)
"""


def mangled_label_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Match labels whose order id was reformatted by a spreadsheet (e.g. ``123.0``) to their orders."""
    warehouse = Warehouse(spark, tables)
    return reconciliation.repaired_id_matches(
        warehouse.returned_labels(), warehouse.order_lines
    )


_BARE_ID_SQL = """
    if(regexp_full_match(trim(order_id, ' '), '[0-9]+([.]0+)?'),
        coalesce(nullif(ltrim(split_part(trim(order_id, ' '), '.', 1), '0'), ''), '0'),
        trim(order_id, ' '))
"""
MANGLED_LABEL_IDS_SQL = f"""
    SELECT batch_date, f.broker, tracking_number, f.order_id, min(o.order_id) AS matched_order_id
    FROM (
        SELECT *, {_BARE_ID_SQL} AS bare_id
        FROM ({CONFORM_TRACKING_FEEDS_SQL}) ANTI JOIN order_lines USING (batch_date, order_id)
        WHERE tracking_number IS NOT NULL) f
    JOIN (SELECT *, {_BARE_ID_SQL} AS bare_id FROM order_lines) o USING (batch_date, bare_id)
    GROUP BY ALL HAVING count(DISTINCT o.order_id) = 1
"""


def labels_to_void(spark: SparkSession, tables: str) -> DataFrame:
    """Find paid labels that no longer match a parcel after a sheet correction, for refund requests."""
    warehouse = Warehouse(spark, tables)
    superseded = warehouse.with_tables(
        order_lines=get_superseded_rows(warehouse.order_lines, warehouse.resent_lines)
    )
    match_columns = ("recipient", "address1", "zip", "rubber_stamp")
    return reconciliation.labels_to_void(
        warehouse.live_labels(
            "batch_date", "merchant", "order_id", "cost", *match_columns
        ),
        superseded.lines_with("order_id"),
        warehouse.corrected().lines_with("order_id"),
    )


LABELS_TO_VOID_SQL = f"""
    WITH sent AS (
        SELECT *, revision = max(revision) OVER (PARTITION BY batch_date, merchant) AS stands
        FROM (SELECT *, 1 AS revision FROM order_lines UNION ALL BY NAME FROM resent_lines)),
    lines AS (WITH order_lines AS (FROM sent) {CLEAN_ORDER_LINES_SQL}),
    void AS (
        SELECT tracking_number, batch_date, min(o.merchant) AS merchant, order_id, cost
        FROM ({LIVE_LABELS_SQL}) l JOIN lines o USING (batch_date, order_id)
        WHERE {normalize_text_sql("l.recipient")} IS NOT DISTINCT FROM {normalize_text_sql("o.recipient")}
            AND {normalize_text_sql("l.address1")} IS NOT DISTINCT FROM {normalize_text_sql("o.address1")}
            AND l.zip[:5] IS NOT DISTINCT FROM o.zip[:5] AND coalesce(l.merchant = o.merchant, true)
            AND coalesce(ends_with(' ' || rubber_stamp, ' ' || if(quantity >= 2, sku || ' x' || quantity, sku)), true)
        GROUP BY ALL HAVING NOT bool_or(stands))
    SELECT tracking_number, batch_date, merchant, order_id, coalesce(change, 'removed') AS change,
        cost::DOUBLE AS cost
    FROM void LEFT JOIN (SELECT DISTINCT batch_date, merchant, order_id, 'changed' AS change FROM lines WHERE stands)
        USING (batch_date, merchant, order_id)
"""


def repeat_label_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely duplicate label purchases for the same parcel, as refund candidates."""
    return reconciliation.repeat_purchases(Warehouse(spark, tables).label_tracking)


REPEAT_LABEL_PURCHASES_SQL = f"""
    SELECT tracking_number, batch_date, order_id, row_number() OVER parcel AS purchase_no,
        first(tracking_number) OVER parcel AS first_tracking_number, cost::DOUBLE AS cost
    FROM ({LIVE_LABELS_SQL}) WHERE order_id IS NOT NULL AND weight_oz IS NOT NULL AND zip IS NOT NULL
    WINDOW parcel AS (
        PARTITION BY order_id, weight_oz, zip[:5]
        ORDER BY label_created_at NULLS LAST, tracking_number)
    QUALIFY purchase_no > 1
"""


def label_address_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Find labels whose recipient or address does not match the order."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels(
        "batch_date", "order_id", "recipient", "address1", "zip"
    )
    return reconciliation.address_mismatches(labels, warehouse.order_lines)


LABEL_ADDRESS_MISMATCHES_SQL = f"""
    SELECT tracking_number, batch_date, order_id, row_id, o.merchant,
        {normalize_text_sql("l.recipient")} IS DISTINCT FROM {normalize_text_sql("o.recipient")}
            AS recipient_differs,
        {normalize_text_sql("l.address1")} IS DISTINCT FROM {normalize_text_sql("o.address1")} AS address_differs,
        l.zip[:5] IS DISTINCT FROM o.zip[:5] AS zip_differs
    FROM ({LIVE_LABELS_SQL}) l JOIN order_lines o USING (batch_date, order_id)
    WINDOW label AS (PARTITION BY tracking_number)
    QUALIFY bool_and(recipient_differs OR address_differs OR zip_differs) OVER label
        AND row_id = min(row_id) OVER label
"""


def catalog_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ordered SKUs with no weight, each with its closest catalog match."""
    warehouse = Warehouse(spark, tables)
    return catalog.catalog_gaps(warehouse.lines_with("sku"), warehouse.sku_catalog)


def billed_weight_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find parcels whose billed weight differs from the catalog weight by more than 10%."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels("batch_date", "order_id", "weight_oz")
    return catalog.weight_discrepancies(
        warehouse.lines_with("order_id"), labels, warehouse.sku_catalog
    )


SINGLE_PARCELS_SQL = f"""
    SELECT row_id, o.merchant, sku, quantity, tracking_number, weight_oz
    FROM (FROM ({CLEAN_ORDER_LINES_SQL})
        QUALIFY count(*) OVER (PARTITION BY batch_date, order_id) = 1) o
    JOIN (FROM ({LIVE_LABELS_SQL})
        QUALIFY count(*) OVER (PARTITION BY batch_date, order_id) = 1) USING (batch_date, order_id)
"""
BILLED_WEIGHT_AUDIT_SQL = f"""
    SELECT tracking_number, row_id, merchant, sku, quantity, expected::DOUBLE AS expected_oz,
        weight_oz::DOUBLE AS billed_oz, (weight_oz - expected)::DOUBLE AS difference_oz
    FROM (
        SELECT *, weight::DECIMAL(24, 3) * quantity * 16 AS expected
        FROM ({SINGLE_PARCELS_SQL}) JOIN sku_catalog USING (sku))
    WHERE expected > 0 AND abs(weight_oz - expected) * 10 > expected
"""


def backfill_catalog_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return a copy of the catalog with missing SKUs backfilled from billed weights."""
    warehouse = Warehouse(spark, tables)
    labels = warehouse.live_labels("batch_date", "order_id", "weight_oz")
    billed_weights = staged(
        catalog.billed_unit_weights(warehouse.lines_with("order_id"), labels)
    )
    table = catalog_table(spark, scratch_path(spark, "catalog"))
    insert_missing_skus(table, warehouse.sku_catalog, "catalog")
    insert_missing_skus(table, billed_weights, "labels")
    backfilled = (
        table.read()
        .join(billed_weights.drop("weight"), "sku", "left")
        .fillna(0, ["observations"])
    )
    return backfilled.select(
        "sku", col("weight").cast("double"), "origin", "observations"
    )


BACKFILL_CATALOG_WEIGHTS_SQL = f"""
    SELECT sku, if(c.sku IS NULL, thousandths / 1000, weight)::DOUBLE AS weight,
        if(c.sku IS NULL, 'labels', 'catalog') AS origin, coalesce(n, 0) AS observations
    FROM sku_catalog c FULL JOIN (
        SELECT sku, count(*) OVER (PARTITION BY sku) AS n,
            ((weight_oz * 1000)::BIGINT + 8::BIGINT * quantity) // (16::BIGINT * quantity)
                AS thousandths
        FROM ({SINGLE_PARCELS_SQL}) WHERE sku IS NOT NULL AND quantity > 0 AND weight_oz > 0
        QUALIFY row_number() OVER (PARTITION BY sku ORDER BY weight_oz / quantity) = (n + 1) // 2
    ) USING (sku)
"""
