"""Weekly statements partitioned by merchant and week, and rebilling after sheet corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelyard.analytics.billing import (
    allocate_costs,
    weekly_charges,
    with_running_total,
)
from parcelyard.functions.dates import is_on_days
from parcelyard.operators.revisions import get_latest_revisions, find_newer_revisions
from parcelyard.plans.tracking import track, tracking_output
from parcelyard.profiles import DAY_KEYS, SHEET_KEYS
from parcelyard.schemas import REVISIONS_SCHEMA
from parcelyard.scratch import scratch_scope, staged
from parcelyard.sinks.batches import BatchOutput
from parcelyard.sinks.tables import PartitionedTable, distinct_days
from parcelyard.sources.folders import empty_dataframe
from parcelyard.warehouse import Warehouse

WEEK_KEYS = ["merchant", "week_start"]
STATEMENTS_SCHEMA = (
    "merchant string, week_start date, lines bigint, billed_lines bigint, postage_cents bigint, "
    "surcharge_cents bigint, total_cents bigint, running_cents bigint"
)
ADJUSTMENTS_SCHEMA = (
    "merchant string, week_start date, lines_before bigint, lines_after bigint, "
    "cents_before bigint, cents_after bigint, adjustment_cents bigint"
)


@scratch_scope()
def write_statements(
    warehouse: Warehouse, folder: str, weeks: Sequence[date] | None = None
) -> PartitionedTable:
    """Bill the weeks containing the given dates (all by default), overwriting changed statements.

    Charges for other weeks come from their stored statements, so running totals are updated
    without reading those weeks' orders. A statement with no remaining lines is cleared.
    """
    table = PartitionedTable(warehouse.spark, folder, STATEMENTS_SCHEMA, WEEK_KEYS)
    _upsert_statements(table, *_compute_charges(warehouse, weeks))
    return table


@dataclass(frozen=True)
class BillingStore:
    """Tracked orders and statements under one folder, kept in sync with sheet revisions."""

    spark: SparkSession
    folder: str

    @property
    def tracked(self) -> BatchOutput:
        return tracking_output(self.spark, f"{self.folder}/tracking")

    @property
    def statements(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/statements", STATEMENTS_SCHEMA, WEEK_KEYS
        )

    @property
    def adjustments(self) -> PartitionedTable:
        """The original and current charges for each rebilled week."""
        return PartitionedTable(
            self.spark, f"{self.folder}/adjustments", ADJUSTMENTS_SCHEMA, ["merchant"]
        )

    @property
    def billed_revisions(self) -> PartitionedTable:
        """The revision billed for each sheet. Sheets with no entry were billed at their first revision."""
        return PartitionedTable(
            self.spark, f"{self.folder}/billed_revisions", REVISIONS_SCHEMA, DAY_KEYS
        )

    @scratch_scope()
    def rebill(self, warehouse: Warehouse) -> list[date]:
        """Rerun tracking and billing for days with a newer, unbilled sheet revision; return those days.

        Days are reprocessed in full because merchants who share an order id share its postage.
        The original totals are saved before any overwrite and the revisions are recorded last,
        so an interrupted run is safe to retry.
        """
        days = distinct_days(
            find_newer_revisions(warehouse.resent_lines, self.billed_revisions.read())
        )
        if days:
            corrected = warehouse.corrected()
            charges, week_filter = _compute_charges(corrected, days)
            charges = staged(charges)
            self.statements.recover()
            self.adjustments.merge(
                lambda existing: _update_adjustments(
                    existing, self.statements.read(), charges, week_filter
                )
            )
            _upsert_statements(self.statements, charges, week_filter)
            track(corrected, self.tracked.folder, days=days)
            self.billed_revisions.upsert(
                get_latest_revisions(corrected.only(days).order_lines), SHEET_KEYS
            )
        return days


def _compute_charges(
    warehouse: Warehouse, weeks: Sequence[date] | None
) -> tuple[DataFrame, Column]:
    """Return the charges for the weeks containing the given dates, and a predicate for those weeks."""
    week_filter = lit(True)
    if weeks is not None:
        week_starts = sorted({day - timedelta(day.weekday()) for day in weeks})
        warehouse = warehouse.only(
            [day + timedelta(n) for day in week_starts for n in range(7)]
        )
        week_filter = is_on_days(week_starts, "week_start")
    allocated = allocate_costs(
        warehouse.lines, warehouse.returned_labels(), warehouse.order_lines
    )
    return weekly_charges(allocated, warehouse.rules), week_filter


def _upsert_statements(
    table: PartitionedTable, charges: DataFrame, week_filter: Column
) -> None:
    def get_changed_statements(existing: DataFrame) -> DataFrame:
        other_weeks = existing.where(~week_filter).select(*charges.columns)
        return with_running_total(other_weeks.unionByName(charges)).subtract(existing)

    table.recover()
    if table.exists():
        charges = staged(charges)
        obsolete_statements = (
            table.read().where(week_filter).join(charges, WEEK_KEYS, "left_anti")
        )
        table.replace(
            empty_dataframe(table.spark, STATEMENTS_SCHEMA),
            covering=obsolete_statements,
        )
    table.merge(get_changed_statements)


def _update_adjustments(
    adjustments: DataFrame,
    statements: DataFrame,
    charges: DataFrame,
    week_filter: Column,
) -> DataFrame:
    """Return all adjustments, recomputing the rebilled weeks from the new charges."""
    saved_baselines = adjustments.select(*WEEK_KEYS, "lines_before", "cents_before")
    unadjusted = statements.join(saved_baselines, WEEK_KEYS, "left_anti").select(
        *WEEK_KEYS, "lines", "total_cents"
    )
    after = charges.select(
        *WEEK_KEYS,
        col("lines").alias("lines_after"),
        col("total_cents").alias("cents_after"),
    )
    updated = (
        saved_baselines.union(unadjusted)
        .where(week_filter)
        .join(after, WEEK_KEYS, "full")
        .fillna(0)
    )
    updated = updated.withColumn(
        "adjustment_cents", col("cents_after") - col("cents_before")
    )
    return adjustments.where(~week_filter).unionByName(updated)
