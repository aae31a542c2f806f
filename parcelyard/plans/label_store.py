"""A table of every label's latest known status and cost.

Labels are partitioned by ``home_date``, the date they were first stored under, and never change
partition. Downloads cover recent labels, so a load rewrites a few recent partitions and reads only
tracking numbers from the rest. Carriers assign tracking numbers sequentially and partitions are
sorted by them, so Parquet's page indexes can skip all pages outside the load's number ranges.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit, pmod, xxhash64

from parcelyard.functions.dates import is_on_days
from parcelyard.operators.joins import join_lookup
from parcelyard.operators.labels import get_latest_labels
from parcelyard.schemas import columns_ddl
from parcelyard.scratch import scratch_scope, staged
from parcelyard.sinks.tables import PartitionedTable, distinct_days

_SERIES_CHARACTERS, _RANGES = 4, 32

_LATEST_COLUMN_TYPES = {
    "feed_row_id": "bigint",
    "batch_date": "date",
    "order_id": "string",
    "carrier": "string",
    "status": "string",
    "cost": "decimal(10,2)",
    "tracking_status": "string",
    "tracking_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
CURRENT_LABELS_SCHEMA = (
    f"tracking_number string, {columns_ddl(_LATEST_COLUMN_TYPES)}, "
    "first_received_at timestamp_ntz, home_date date"
)


def label_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, CURRENT_LABELS_SCHEMA, ["home_date"], sort_by=["tracking_number"]
    )


@scratch_scope()
def merge_labels(table: PartitionedTable, load: DataFrame) -> DataFrame:
    """Upsert a load into the table, keeping the latest record for each tracking number.

    Loads may arrive out of order or be replayed. Returns the rows of the rewritten partitions.
    """
    first_seen_aggregates = {
        "first_received_at": F.min("received_at"),
        "first_date": F.min("batch_date"),
    }
    updates = staged(
        get_latest_labels(load, *_LATEST_COLUMN_TYPES, **first_seen_aggregates)
    )

    def upsert(existing: DataFrame) -> DataFrame:
        candidates = existing.where(_tracking_number_range_filter(updates))
        matched = join_lookup(
            candidates,
            updates.select("tracking_number"),
            "tracking_number",
            "left_semi",
        )
        affected_dates = distinct_days(
            matched.select("home_date").union(updates.select("first_date")), "home_date"
        )
        affected_rows = existing.where(is_on_days(affected_dates, "home_date"))
        return get_latest_labels(
            affected_rows.unionByName(updates, allowMissingColumns=True),
            *_LATEST_COLUMN_TYPES,
            first_received_at=F.min("first_received_at"),
            home_date=coalesce(F.min("home_date"), F.min("first_date")),
        )

    return table.merge(upsert)


def _tracking_number_range_filter(labels: DataFrame) -> Column:
    """Build a predicate covering all given tracking numbers, with one min/max range per prefix hash bucket."""
    tracking_number = col("tracking_number")
    prefix_bucket = pmod(
        xxhash64(left(tracking_number, lit(_SERIES_CHARACTERS))), lit(_RANGES)
    )
    ranges = (
        labels.groupBy(prefix_bucket)
        .agg(F.min(tracking_number), F.max(tracking_number))
        .collect()
    )
    return reduce(
        or_,
        (tracking_number.between(lower, upper) for _, lower, upper in ranges),
        lit(False),
    )
