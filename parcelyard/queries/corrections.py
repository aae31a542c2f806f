"""Queries for rebilling corrected sheets and retrying failed label purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelyard.functions.dates import week_start
from parcelyard.operators.tracking import ADDRESS_COLUMNS
from parcelyard.plans.broker_uploads import write_follow_up_uploads
from parcelyard.plans.cycle import tracking_coverage
from parcelyard.plans.statements import WEEK_KEYS, BillingStore, write_statements
from parcelyard.plans.tracking import track
from parcelyard.queries.costs import MERCHANT_WEEKLY_STATEMENT_SQL
from parcelyard.queries.orders import LATEST_SHEETS_SQL
from parcelyard.queries.shipping import LABEL_UPLOAD_BATCHES_SQL
from parcelyard.queries.tracking import CURRENT_LABELS_SQL, TRACK_ALL_MERCHANTS_SQL
from parcelyard.scratch import scratch_path, staged
from parcelyard.warehouse import Warehouse


def rebill_corrected_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Track and bill the original sheets, then the corrected ones, and return the weekly adjustments."""
    warehouse = Warehouse(spark, tables)
    store = BillingStore(spark, scratch_path(spark, "accounts"))

    def read_weekly_metrics(suffix: str) -> DataFrame:
        coverage = tracking_coverage(store.tracked.read()).withColumn(
            "week_start", week_start("batch_date")
        )
        tracked = coverage.groupBy(*WEEK_KEYS).agg(
            F.sum("tracked_lines").alias("tracked")
        )
        weekly = (
            store.statements.read()
            .withColumnRenamed("total_cents", "cents")
            .join(tracked, WEEK_KEYS, "left")
        )
        return weekly.select(
            *WEEK_KEYS, *(col(name).alias(f"{name}_{suffix}") for name in metrics)
        )

    metrics = ("lines", "tracked", "cents")
    track(warehouse, store.tracked.folder)
    write_statements(warehouse, store.statements.path)
    before = staged(read_weekly_metrics("before"))
    store.rebill(warehouse)
    return (
        before.join(read_weekly_metrics("after"), WEEK_KEYS, "full")
        .fillna(0)
        .select(
            *WEEK_KEYS,
            *(f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")),
            (col("cents_after") - col("cents_before")).alias("adjustment_cents"),
        )
    )


_BILLED_WEEKS_SQL = f"""
    SELECT merchant, week_start, lines, tracked, total_cents
    FROM ({MERCHANT_WEEKLY_STATEMENT_SQL}) JOIN (
        SELECT merchant, date_trunc('week', batch_date)::DATE AS week_start,
            count(DISTINCT (batch_date, row_id)) FILTER (trk_number IS NOT NULL) AS tracked
        FROM ({TRACK_ALL_MERCHANTS_SQL}) GROUP BY ALL) USING (merchant, week_start)
"""
REBILL_CORRECTED_SHEETS_SQL = f"""
    WITH corrected AS ({LATEST_SHEETS_SQL})
    SELECT merchant, week_start,
        coalesce(a.lines, 0) AS lines_before, coalesce(b.lines, 0) AS lines_after,
        coalesce(a.tracked, 0) AS tracked_before, coalesce(b.tracked, 0) AS tracked_after,
        coalesce(a.total_cents, 0) AS cents_before, coalesce(b.total_cents, 0) AS cents_after,
        cents_after - cents_before AS adjustment_cents
    FROM ({_BILLED_WEEKS_SQL}) a
    FULL JOIN (WITH order_lines AS (FROM corrected) {_BILLED_WEEKS_SQL}) b USING (merchant, week_start)
"""


def rebuy_failed_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Write follow-up uploads for orders whose labels failed and were not repurchased; return their rows."""
    rows = write_follow_up_uploads(
        Warehouse(spark, tables), scratch_path(spark, "follow-up")
    ).read()
    upload_columns = ("batch_date", "country", "carrier", "item_label", "seq")
    line_columns = ("merchant", "order_id", "recipient", *ADDRESS_COLUMNS)
    return rows.select(
        "row_id", *upload_columns, *line_columns, col("pounds").cast("double"), "reason"
    )


REBUY_FAILED_LABELS_SQL = f"""
    WITH corrected AS ({LATEST_SHEETS_SQL}),
    attempts AS (
        SELECT batch_date, order_id, status FROM ({CURRENT_LABELS_SQL})
        UNION ALL SELECT batch_date, order_id, status FROM label_tracking WHERE tracking_number IS NULL),
    failed AS (
        SELECT batch_date, order_id, if(bool_or(status = 'Refunded'), 'refunded', 'rejected') AS reason
        FROM attempts
        ANTI JOIN (FROM attempts WHERE status = 'Purchased') USING (order_id)
        ANTI JOIN (FROM special_tracking WHERE tracking_number IS NOT NULL) USING (order_id)
        WHERE status IN ('Error', 'Refunded') GROUP BY ALL),
    due AS (
        FROM (WITH order_lines AS (FROM corrected) {LABEL_UPLOAD_BATCHES_SQL}) JOIN failed USING (batch_date, order_id)
        QUALIFY batch_date = max(batch_date) OVER (PARTITION BY merchant, order_id))
    SELECT row_id, batch_date, country, carrier, item_label,
        row_number() OVER (PARTITION BY batch_date, country, carrier, item_label ORDER BY due.seq) AS seq,
        merchant, order_id, recipient, address1, address2, city, state, zip, pounds, reason
    FROM due
"""
