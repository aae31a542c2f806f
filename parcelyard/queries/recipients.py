"""Queries for recipient entity resolution and address analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelyard.analytics import recipients, sketches
from parcelyard.analytics.address_repair import propose_repairs
from parcelyard.operators.cleaning import drop_blank_rows
from parcelyard.profiles import DAY_KEYS
from parcelyard.scratch import scratch_path
from parcelyard.sinks.tables import PartitionedTable
from parcelyard.warehouse import Warehouse


def duplicate_review_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group same-day lines linked by order ID or recipient, so each group is reviewed once."""
    return recipients.review_groups(Warehouse(spark, tables).order_lines)


def link_recipients(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve order lines into households by phone and address, across days and merchants."""
    return recipients.households(Warehouse(spark, tables).order_lines)


def near_duplicate_recipients(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate orders that exact matching misses due to minor spelling differences."""
    return recipients.near_duplicates(Warehouse(spark, tables).order_lines)


def repair_flagged_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Propose corrections for flagged addresses from the buyer's order and delivery history."""
    warehouse = Warehouse(spark, tables)
    return propose_repairs(
        drop_blank_rows(warehouse.order_lines), warehouse.label_tracking
    )


def approx_distinct_recipients(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct recipient count per merchant from stored daily sketches."""
    sketch_dir = scratch_path(spark, "recipient-sketches")
    table = PartitionedTable(spark, sketch_dir, sketches.RECIPIENT_SKETCHES, DAY_KEYS)
    table.replace(sketches.recipient_sketches(Warehouse(spark, tables).order_lines))
    return sketches.distinct_recipients(table.read())


def approx_frequent_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Find addresses, such as freight forwarders, that receive at least 0.1% of all orders."""
    return sketches.frequent_addresses(Warehouse(spark, tables).order_lines)
