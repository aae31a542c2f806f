"""Streaming jobs for order sheet rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, window

from parcelyard.operators.cleaning import (
    all_not_null,
    clean_orders,
    drop_blank_rows,
    parse_cells,
)
from parcelyard.operators.routing import route_lines
from parcelyard.operators.totals import units
from parcelyard.profiles import ALL_MERCHANTS, DAY_KEYS, ManualOverrideMode
from parcelyard.sinks.tables import PartitionedTable
from parcelyard.streaming.jobs import ArrivalLog, StreamJob, build_upsert_writer
from parcelyard.warehouse import Warehouse

# Manual overrides are evaluated per sheet because the day's other sheets may not have arrived yet.
STREAMING_PROFILE = replace(
    ALL_MERCHANTS, hand_marks=ManualOverrideMode.REPLACE_RULE_FOR_SHEET
)


def route_orders(sheet_rows: DataFrame, warehouse: Warehouse, folder: str) -> StreamJob:
    """Clean and route incoming lines and append them to a date-partitioned table. The job is stateless."""
    lines = clean_orders(sheet_rows, warehouse.sku_aliases)
    routed = route_lines(
        lines, warehouse.surcharge_zips, warehouse.rules, STREAMING_PROFILE
    )
    table = PartitionedTable(
        warehouse.spark, f"{folder}/routed", routed.schema, DAY_KEYS
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy(*DAY_KEYS)
        .option("path", table.path)
    )
    return StreamJob(writer, folder, table.read)


def duplicate_alerts(sheet_rows: DataFrame, folder: str) -> StreamJob:
    """Write an alert as soon as an order id repeats within a day, and keep its count up to date.

    Lines with a null id share one alert, with ``id_missing`` set and an empty id. Each micro-batch logs
    its partial counts by day and re-aggregates only the affected days, so no state store is needed.
    """
    key_cols = ["batch_date", "order_id", "id_missing"]
    lines = drop_blank_rows(sheet_rows).withColumns(
        {"id_missing": isnull("order_id"), "order_id": coalesce("order_id", lit(""))}
    )
    occurrences = lines.select(
        *key_cols,
        lit(1).cast("bigint").alias("copies"),
        col("row_id").alias("first_row_id"),
        col("row_id").alias("last_row_id"),
    )
    count_log = ArrivalLog(
        occurrences.sparkSession, f"{folder}/seen", occurrences.schema
    )
    table = PartitionedTable(
        occurrences.sparkSession, f"{folder}/alerts", occurrences.schema, DAY_KEYS
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        agg_funcs = {"copies": F.sum, "first_row_id": F.min, "last_row_id": F.max}
        return df.groupBy(*key_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_log.record(aggregate_counts(batch_df), batch_id)
        table.replace(
            aggregate_counts(count_log.read(count_log.days_of(batch_id))).where(
                col("copies") > 1
            )
        )

    return StreamJob(
        occurrences.writeStream.foreachBatch(process_batch), folder, table.read
    )


def sku_demand(sheet_rows: DataFrame, warehouse: Warehouse, folder: str) -> StreamJob:
    """Maintain line and unit counts per SKU over 24-hour order-time windows that slide every six hours."""
    lines = parse_cells(sheet_rows, warehouse.sku_aliases).where(
        all_not_null("sku", "order_time")
    )
    windowed_counts = lines.groupBy(
        window("order_time", "24 hours", "6 hours"), "sku"
    ).agg(count("*").alias("lines"), units())
    start = col("window.start")
    demand = windowed_counts.select(
        start.alias("window_start"),
        "sku",
        "lines",
        "units",
        start.cast("date").alias("window_date"),
    )
    table = PartitionedTable(
        warehouse.spark, f"{folder}/demand", demand.schema, ["window_date"]
    )
    writer = build_upsert_writer(demand, table, ["window_start", "sku"])
    return StreamJob(writer, folder, lambda: table.read().drop("window_date"))
