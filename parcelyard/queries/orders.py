"""Queries for cleaning and validating order sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard.analytics import orders
from parcelyard.operators import revisions, validation
from parcelyard.operators.cleaning import drop_blank_rows, select_non_blank_rows
from parcelyard.plans.order_store import merge_revisions, revision_table
from parcelyard.plans.shipping import store_findings
from parcelyard.profiles import SHEET_KEYS
from parcelyard.schemas import SHEET_COLUMNS
from parcelyard.scratch import scratch_path
from parcelyard.warehouse import Warehouse

FILLED_ROWS_SQL = (
    f"SELECT * FROM order_lines WHERE coalesce({', '.join(SHEET_COLUMNS)}) IS NOT NULL"
)


def normalize_text_sql(expr: str) -> str:
    return f"regexp_replace(upper(trim({expr}, ' ')), ' +', ' ', 'g')"


def _parse_timestamp_sql(column: str) -> str:
    formats = ("%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M", "%m/%d/%Y %H:%M", "%Y-%m-%d")
    cases = " ".join(
        f"WHEN strftime(try_strptime({column}, '{fmt}'), '{fmt}') = {column} "
        f"THEN try_strptime({column}, '{fmt}')"
        for fmt in formats
    )
    return f"CASE {cases} END"


def clean_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned, typed order lines used by downstream jobs."""
    return Warehouse(spark, tables).lines.select("row_id", *SHEET_KEYS, *SHEET_COLUMNS)


CLEAN_ORDER_LINES_SQL = f"""
    SELECT o.* EXCLUDE (received_at, has_broker_column) REPLACE (
        {_parse_timestamp_sql("order_time")} AS order_time,
        {_parse_timestamp_sql("ship_by")} AS ship_by,
        coalesce(a.sku, o.sku) AS sku,
        CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+([.][0-9]+)?')
            THEN try_cast(split_part(trim(quantity, ' '), '.', 1) AS INT) END AS quantity)
    FROM ({FILLED_ROWS_SQL}) o LEFT JOIN sku_aliases a ON a.spelling = o.sku
"""


def duplicate_order_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Find lines with a duplicate order ID within a day, to avoid buying duplicate labels."""
    lines = select_non_blank_rows(
        Warehouse(spark, tables).order_lines, "row_id", *SHEET_KEYS, "order_id"
    )
    return validation.find_duplicate_order_ids(lines)


DUPLICATE_ORDER_IDS_SQL = f"""
    SELECT row_id, batch_date, merchant, order_id,
        count(*) OVER id AS copies, count(DISTINCT merchant) OVER id AS merchants
    FROM ({FILLED_ROWS_SQL})
    WINDOW id AS (PARTITION BY batch_date, order_id) QUALIFY copies > 1
"""


def duplicate_recipients(spark: SparkSession, tables: str) -> DataFrame:
    """Find distinct orders with the same batch date, store, recipient and address."""
    lines = drop_blank_rows(Warehouse(spark, tables).order_lines)
    return validation.find_duplicate_recipients(
        lines.select("row_id", *SHEET_KEYS, "order_id", *validation.RECIPIENT_KEY)
    )


DUPLICATE_RECIPIENTS_SQL = f"""
    SELECT row_id, batch_date, merchant, order_id, store, recipient, address1, zip,
        count(*) OVER person AS group_size, min(row_id) OVER person AS first_row_id
    FROM ({FILLED_ROWS_SQL} QUALIFY count(*) OVER (PARTITION BY batch_date, order_id) = 1)
    WINDOW person AS (PARTITION BY batch_date, store, recipient, address1, zip)
    QUALIFY group_size > 1
"""


def address_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Return street addresses that a carrier is likely to reject, with the reason."""
    issues = validation.find_address_issues(Warehouse(spark, tables).lines)
    return issues.select("row_id", "issue", *SHEET_KEYS, *validation.SHOWN_CELLS)


ADDRESS_ISSUES_SQL = rf"""
    SELECT row_id, issue, batch_date, merchant, product_name, sku, store, order_id, recipient,
        address1, zip
    FROM (
        SELECT *, unnest(CASE
            WHEN address1 IS NULL THEN ['missing_address']
            WHEN NOT contains(address1, ' ') THEN ['no_space']
            WHEN contains(upper(replace(bare, ' ', '')), 'POBOX') THEN []
            WHEN NOT regexp_matches(bare, '^[\pN零一二三四五六七八九十百千万]') THEN ['no_leading_number']
            ELSE [
                if(regexp_matches(bare, '^\p{{Nd}}+ '), NULL, 'no_space_after_number'),
                if(contains(bare, '城市'), 'city_token', NULL)] END) AS issue
        FROM (SELECT *, translate(address1, '.-', '') AS bare FROM ({CLEAN_ORDER_LINES_SQL})))
    WHERE issue IS NOT NULL
"""


def validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the findings to review before buying labels, partitioned by day."""
    return store_findings(
        Warehouse(spark, tables), scratch_path(spark, "findings")
    ).read()


VALIDATION_REPORT_SQL = f"""
    SELECT row_id, issue, batch_date, merchant, order_id FROM (
        SELECT * FROM ({ADDRESS_ISSUES_SQL})
        UNION ALL BY NAME SELECT *, 'duplicate_order_id' AS issue FROM ({DUPLICATE_ORDER_IDS_SQL})
        UNION ALL BY NAME SELECT *, 'duplicate_recipient' AS issue FROM ({DUPLICATE_RECIPIENTS_SQL})
        UNION ALL BY NAME
        SELECT *, 'bad_quantity' AS issue FROM ({CLEAN_ORDER_LINES_SQL}) WHERE quantity IS NULL)
"""


def sheet_validation_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pass/warn validation flags for each merchant's daily sheet independently."""
    lines = select_non_blank_rows(
        Warehouse(spark, tables).order_lines,
        *SHEET_KEYS,
        "order_id",
        *validation.RECIPIENT_KEY,
    )
    return validation.compute_validation_flags(lines)


SHEET_VALIDATION_FLAGS_SQL = f"""
    SELECT batch_date, merchant, count(*) AS lines,
        count(*) FILTER (copies = 1) AS unique_id_lines,
        bool_or(copies > 1 OR twins > 1) AS has_duplicates,
        bool_and(coalesce(contains(address1, ' '), true)) AS addresses_ok
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY batch_date, merchant, copies, store, recipient, address1, zip) AS twins
        FROM (
            SELECT *, count(*) OVER (PARTITION BY batch_date, merchant, order_id) AS copies
            FROM ({FILLED_ROWS_SQL})))
    GROUP BY ALL
"""


def sheet_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five lines of each sheet, to help spot wrong or misaligned files."""
    preview_cols = ("row_id", "order_id", "sku", "quantity", "recipient", "zip")
    return validation.preview(Warehouse(spark, tables).lines).select(
        *SHEET_KEYS, "position", *preview_cols
    )


SHEET_PREVIEW_SQL = f"""
    SELECT batch_date, merchant,
        row_number() OVER (PARTITION BY batch_date, merchant ORDER BY row_id)::INT AS position,
        row_id, order_id, sku, quantity, recipient, zip
    FROM ({CLEAN_ORDER_LINES_SQL}) QUALIFY position <= 5
"""


def cross_day_repeat_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Find orders that a merchant resent on a later day, which the daily duplicate check misses."""
    warehouse = Warehouse(spark, tables)
    return orders.cross_day_repeats(
        warehouse.order_lines, warehouse.label_tracking, warehouse.special_tracking
    )


BOTH_FEEDS_SQL = """
    SELECT batch_date, order_id, tracking_number FROM label_tracking
    UNION ALL SELECT batch_date, order_id, tracking_number FROM special_tracking
"""
CROSS_DAY_REPEAT_ORDERS_SQL = f"""
    SELECT *, (batch_date - previous_date)::INT AS gap_days,
        EXISTS (
            SELECT 1 FROM ({BOTH_FEEDS_SQL}) f
            WHERE f.order_id = o.order_id AND tracking_number IS NOT NULL
                AND f.batch_date < o.batch_date) AS already_labelled
    FROM (
        SELECT merchant, order_id, batch_date, count(*) AS lines,
            lag(batch_date) OVER (PARTITION BY merchant, order_id ORDER BY batch_date)
                AS previous_date
        FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1, 2, 3) o
    WHERE previous_date IS NOT NULL
"""


def zip_state_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find lines whose state conflicts with their ZIP prefix; state determines lane and country."""
    return orders.zip_state_conflicts(Warehouse(spark, tables).order_lines)


ZIP_STATE_CONFLICTS_SQL = """
    WITH placed AS (
        SELECT row_id, batch_date, merchant, zip[:3] AS zip3, state FROM order_lines
        WHERE state IS NOT NULL AND regexp_matches(zip, '^[0-9]{5}')),
    usual AS (
        SELECT zip3, state AS usual_state, count(*) AS usual_lines,
            (sum(count(*)) OVER (PARTITION BY zip3))::BIGINT AS area_lines
        FROM placed GROUP BY 1, 2 QUALIFY 2 * usual_lines > area_lines)
    SELECT * FROM placed JOIN usual USING (zip3) WHERE state <> usual_state
"""


def parcel_consolidation(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of lines within a sheet that could be consolidated into one parcel."""
    warehouse = Warehouse(spark, tables)
    return orders.consolidation_candidates(
        warehouse.lines_with("recipient"), warehouse.sku_catalog
    )


PARCEL_CONSOLIDATION_SQL = f"""
    SELECT min(row_id) AS first_row_id, batch_date, merchant, count(*) AS lines,
        count(DISTINCT order_id) AS orders,
        if(count(quantity * weight) = count(*), sum(quantity * weight), NULL)::DOUBLE AS pounds,
        count(*) - 1 AS labels_saved
    FROM ({CLEAN_ORDER_LINES_SQL}) LEFT JOIN sku_catalog USING (sku)
    WHERE recipient IS NOT NULL AND address1 IS NOT NULL AND zip IS NOT NULL
    GROUP BY batch_date, merchant, {normalize_text_sql("recipient")}, {normalize_text_sql("address1")},
        {normalize_text_sql("coalesce(address2, '')")}, zip[:5]
    HAVING count(*) > 1
"""


def merge_resent_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Merge corrected sheets into the order table in arrival order and return the result."""
    warehouse = Warehouse(spark, tables)
    table = revision_table(spark, scratch_path(spark, "orders"))
    merge_revisions(table, revisions.with_initial_revision(warehouse.order_lines))
    is_first_correction = col("revision") <= 2
    for batch_filter in (is_first_correction, ~is_first_correction):
        merge_revisions(table, warehouse.resent_lines.where(batch_filter))
    line_cols = (
        "order_id",
        "sku",
        "quantity",
        "recipient",
        "address1",
        "state",
        "zip",
        "broker",
    )
    return table.read().select(
        *SHEET_KEYS, "row_id", "revision", "has_broker_column", *line_cols
    )


LATEST_SHEETS_SQL = """
    SELECT * FROM (SELECT *, 1 AS revision FROM order_lines UNION ALL BY NAME FROM resent_lines)
    QUALIFY revision = max(revision) OVER (PARTITION BY batch_date, merchant)
"""
MERGE_RESENT_SHEETS_SQL = f"""
    SELECT batch_date, merchant, row_id, revision, has_broker_column, order_id, sku, quantity,
        recipient, address1, state, zip, broker
    FROM ({LATEST_SHEETS_SQL})
"""


def resent_sheet_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return orders added, removed or changed by a corrected sheet, to buy or void their labels."""
    warehouse = Warehouse(spark, tables)
    return revisions.diff_revisions(warehouse.order_lines, warehouse.resent_lines)


RESENT_SHEET_CHANGES_SQL = """
    WITH resent AS (
        SELECT batch_date, merchant, max(revision) AS revision FROM resent_lines GROUP BY ALL),
    versions AS (
        SELECT *, false AS is_new FROM order_lines JOIN resent USING (batch_date, merchant)
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM resent_lines JOIN resent USING (batch_date, merchant, revision)),
    contents AS (
        SELECT batch_date, merchant, order_id, revision,
            list_sort(list(content) FILTER (NOT is_new)) AS old,
            list_sort(list(content) FILTER (is_new)) AS new
        FROM (
            SELECT *, [sku, quantity, recipient, address1, address2, city, state, zip] AS content
            FROM versions WHERE order_id IS NOT NULL)
        GROUP BY ALL)
    SELECT batch_date, merchant, order_id, revision,
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
            AS change,
        coalesce(len(old), 0) AS lines_before, coalesce(len(new), 0) AS lines_after
    FROM contents WHERE old IS DISTINCT FROM new
"""
