"""Shipping runs for past days: reprocessing after corrections and backfilling date ranges."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from parcelyard.operators.revisions import find_newer_revisions
from parcelyard.operators.totals import total
from parcelyard.operators.uploads import upload_keys
from parcelyard.plans import shipping_files as files
from parcelyard.plans.shipping import ship, shipping_output
from parcelyard.profiles import ALL_MERCHANTS
from parcelyard.schemas import (
    LABEL_UPLOAD_HEADERS,
    PICK_LIST_HEADERS,
    SPECIAL_UPLOAD_HEADERS,
)
from parcelyard.sinks.batches import BatchOutput, ProgressCallback, log_progress
from parcelyard.sinks.tables import distinct_days
from parcelyard.warehouse import Warehouse


def reship_corrected_days(warehouse: Warehouse, folder: str) -> list[date]:
    """Rerun shipping for days with a sheet revision newer than the one shipped; return those days.

    Each day is reprocessed in full because its uploads combine all merchants, and one sheet can
    change the routing of the others.
    """
    shipped_revisions = shipping_output(warehouse.spark, folder).revisions()
    days = distinct_days(
        find_newer_revisions(warehouse.resent_lines, shipped_revisions)
    )
    if days:
        ship(warehouse.corrected(), folder, days=days)
    return days


def backfill(
    warehouse: Warehouse,
    folder: str,
    first_day: date,
    last_day: date,
    days_per_run: int = 7,
    progress: ProgressCallback = log_progress,
) -> list[date]:
    """Run shipping for days in the range that are not complete in ``folder``; return those days.

    To resume an interrupted backfill, call it again with the same arguments. At most
    ``days_per_run`` days of work are lost. Those days are reprocessed in full, as are previews
    and days shipped for only a subset of merchants.
    """
    completed_days = set(
        distinct_days(shipping_output(warehouse.spark, folder).finished())
    )
    days = distinct_days(warehouse.order_lines)
    pending_days = [
        day
        for day in days
        if first_day <= day <= last_day and day not in completed_days
    ]
    for start in range(0, len(pending_days), days_per_run):
        ship(
            warehouse,
            folder,
            days=pending_days[start : start + days_per_run],
            progress=progress,
        )
    return pending_days


def summarize_upload_files(output: BatchOutput) -> DataFrame:
    """Aggregate ``lines``, ``merchants`` and ``pounds`` per label upload file of a shared run."""
    rows = output.read_csv(files.LABEL_UPLOADS, LABEL_UPLOAD_HEADERS)
    return rows.groupBy(*upload_keys(ALL_MERCHANTS)).agg(
        count("*").alias("lines"),
        count_distinct("merchant").alias("merchants"),
        F.sum(col("pounds").cast("decimal(21,3)")).cast("double").alias("pounds"),
    )


def count_output_rows(output: BatchOutput) -> DataFrame:
    """Read the output files and count their rows by batch date and file type."""
    sources = {
        "pick_lines": output.read_csv(files.PICK_LISTS, PICK_LIST_HEADERS),
        "special_lines": output.read_csv(files.SPECIAL_UPLOAD, SPECIAL_UPLOAD_HEADERS),
        "label_lines": output.read_csv(files.LABEL_UPLOADS, LABEL_UPLOAD_HEADERS).drop(
            "merchant"
        ),
        "manifest_lines": output.read_lines(files.MANIFEST),
        "findings": output.read_csv(files.FINDINGS, files.FINDINGS_HEADERS).drop(
            "merchant"
        ),
    }
    rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (source.withColumn(name, lit(1)) for name, source in sources.items()),
    )
    return rows.groupBy("batch_date").agg(
        count_distinct("merchant").alias("pick_lists"),
        *(total(name).alias(name) for name in sources),
    )
