"""Streaming jobs for the brokers' tracking feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit, when

from parcelyard.analytics.billing import spend_aggregates
from parcelyard.functions.dates import is_on_days
from parcelyard.operators import tracking
from parcelyard.operators.cleaning import all_not_null
from parcelyard.plans.label_store import label_table, merge_labels
from parcelyard.plans.tracking import tracked_schema
from parcelyard.profiles import ALL_MERCHANTS, DAY_KEYS, FILE_KEYS, ORDER_KEYS
from parcelyard.scratch import scratch_scope
from parcelyard.session import COPARTITIONED_JOIN_SETTINGS, preferring
from parcelyard.sinks.tables import PartitionedTable, distinct_days
from parcelyard.sources.folders import empty_dataframe
from parcelyard.streaming.jobs import ArrivalLog, StreamJob
from parcelyard.warehouse import Warehouse

PAIRS_SCHEMA = (
    "row_id bigint, feed_row_id bigint, batch_date date, merchant string, order_id string, "
    "tracking_number string, wait_seconds bigint"
)
SPEND_SCHEMA = (
    "batch_date date, carrier string, labels bigint, spend_cents bigint, refunds bigint, "
    "home_date date"
)


def late_tracking(
    label_rows: DataFrame, special_rows: DataFrame, warehouse: Warehouse, folder: str
) -> StreamJob:
    """Maintain the tracked orders table, recomputing the days that receive labels in each micro-batch.

    Days missing from the table are backfilled immediately, so lines appear before their labels arrive.
    """
    spark, rules = warehouse.spark, warehouse.rules
    combined = label_rows.unionByName(
        special_rows.withColumn("special", lit(True)), allowMissingColumns=True
    )
    label_log = ArrivalLog(
        spark, f"{folder}/labels", tracking.conform_label_feed(label_rows).schema
    )
    table = PartitionedTable(
        spark, f"{folder}/tracked", tracked_schema(ALL_MERCHANTS), DAY_KEYS
    )

    @scratch_scope()
    def recompute_tracking(days: Sequence[date]) -> None:
        if days:
            lines, sheet_rows = (
                df.where(is_on_days(days))
                for df in (warehouse.lines, warehouse.order_lines)
            )
            tracked = tracking.build_tracked_orders(
                lines, label_log.read(days), rules, ALL_MERCHANTS, sheet_rows
            )
            with preferring(spark, COPARTITIONED_JOIN_SETTINGS):
                table.replace(tracked, clustered=True)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds = batch_df.where(isnull("special")), batch_df.where("special")
        label_log.record(
            tracking.conform_feeds(*feeds, warehouse.manifests, rules, ALL_MERCHANTS),
            batch_id,
        )
        recompute_tracking(label_log.days_of(batch_id))

    recompute_tracking(
        sorted(set(distinct_days(warehouse.order_lines)) - set(table.days()))
    )
    return StreamJob(
        combined.writeStream.foreachBatch(process_batch), folder, table.read
    )


def order_label_pairs(
    sheet_rows: DataFrame, label_rows: DataFrame, folder: str
) -> StreamJob:
    """Join order lines to their order's labels, appending each pair once when both sides have arrived.

    ``wait_seconds`` is the time from line arrival to label arrival, negative if the label came first.
    """
    spark = sheet_rows.sparkSession
    lines = sheet_rows.select(
        *ORDER_KEYS, "row_id", "merchant", col("received_at").alias("line_at")
    )
    labels = label_rows.where(all_not_null("tracking_number")).select(
        *ORDER_KEYS,
        "feed_row_id",
        "tracking_number",
        col("received_at").alias("label_at"),
    )
    combined = lines.unionByName(labels, allowMissingColumns=True).where(
        all_not_null("order_id")
    )
    input_log = ArrivalLog(spark, f"{folder}/waiting", combined.schema)
    pair_log = ArrivalLog(spark, f"{folder}/pairs", PAIRS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_log.record(batch_df, batch_id)
        logged_rows = input_log.read(input_log.days_of(batch_id))
        logged_lines = logged_rows.where(all_not_null("row_id")).select(
            *lines.columns, "arrival"
        )
        logged_labels = logged_rows.where(all_not_null("feed_row_id")).select(
            *labels.columns, "arrival"
        )
        is_new = col("arrival") == batch_id
        pairs = logged_lines.where(is_new).join(
            logged_labels.drop("arrival"), ORDER_KEYS
        )
        pairs = pairs.union(
            logged_lines.where(~is_new).join(
                logged_labels.where(is_new).drop("arrival"), ORDER_KEYS
            )
        )
        wait_seconds = (col("label_at") - col("line_at")).cast("bigint")
        pair_log.record(pairs.withColumn("wait_seconds", wait_seconds), batch_id)

    writer = combined.writeStream.foreachBatch(process_batch)
    return StreamJob(writer, folder, lambda: pair_log.read().drop("arrival"))


def label_spend(label_rows: DataFrame, folder: str) -> StreamJob:
    """Maintain postage totals per day and carrier, using the latest record for each label.

    Refunds and corrections retract earlier amounts, which a streaming sum does not support.
    Instead, each micro-batch is merged into a table of current labels, and totals are recomputed
    for the rewritten partitions.
    """
    spark = label_rows.sparkSession
    labels = label_table(spark, f"{folder}/labels")
    totals = PartitionedTable(
        spark, f"{folder}/spend", SPEND_SCHEMA, labels.partition_by
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merged = merge_labels(labels, batch_df).fillna("unknown", ["carrier"])
        agg_exprs = [expr.alias(name) for name, expr in spend_aggregates().items()]
        totals.replace(
            merged.groupBy("home_date", "batch_date", "carrier").agg(*agg_exprs)
        )

    def read_totals() -> DataFrame:
        agg_exprs = [
            F.sum(name).alias(name) for name in ("labels", "spend_cents", "refunds")
        ]
        return totals.read().groupBy("batch_date", "carrier").agg(*agg_exprs)

    return StreamJob(
        label_rows.writeStream.foreachBatch(process_batch), folder, read_totals
    )


def manifest_progress(
    label_rows: DataFrame, manifests: DataFrame, folder: str
) -> StreamJob:
    """Maintain daily counts of expected and received tracking files.

    Received files are logged by day, and each micro-batch rewrites only the days it has files for.
    Days with a new manifest or a changed expected file count are recomputed immediately.
    """
    spark = label_rows.sparkSession
    files = label_rows.select(*FILE_KEYS, "received_at")
    file_log = ArrivalLog(spark, f"{folder}/files", files.schema)
    schema = _compute_manifest_progress(
        empty_dataframe(spark, files.schema), manifests
    ).schema
    table = PartitionedTable(spark, f"{folder}/progress", schema, DAY_KEYS)

    def get_latest_per_file(df: DataFrame) -> DataFrame:
        return df.groupBy(*FILE_KEYS).agg(F.max("received_at").alias("received_at"))

    def recompute_progress(days: Sequence[date]) -> None:
        if days:
            table.replace(
                _compute_manifest_progress(
                    get_latest_per_file(file_log.read(days)),
                    manifests.where(is_on_days(days)),
                )
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_log.record(get_latest_per_file(batch_df), batch_id)
        recompute_progress(file_log.days_of(batch_id))

    expected_counts = manifests.groupBy("batch_date").agg(count_distinct("file_name"))
    recompute_progress(
        distinct_days(
            expected_counts.subtract(
                table.read().select("batch_date", "expected_files")
            )
        )
    )
    return StreamJob(files.writeStream.foreachBatch(process_batch), folder, table.read)


def _compute_manifest_progress(
    received_files: DataFrame, manifests: DataFrame
) -> DataFrame:
    expected_files = manifests.select(*FILE_KEYS, lit(True).alias("listed")).distinct()
    is_listed = all_not_null("listed")
    is_received = all_not_null("received_at")
    return (
        expected_files.join(received_files, FILE_KEYS, "full")
        .groupBy("batch_date")
        .agg(
            count_if(is_listed).alias("expected_files"),
            count_if(is_listed & is_received).alias("received_files"),
            count_if(is_listed & ~is_received).alias("missing_files"),
            count_if(~is_listed).alias("unlisted_files"),
            F.max(when(is_listed, col("received_at"))).alias("last_received_at"),
        )
    )
