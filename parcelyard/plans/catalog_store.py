"""A persisted copy of the SKU weight catalog, with missing products backfilled from billed parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelyard.schemas import SKU_CATALOG_SCHEMA
from parcelyard.sinks.tables import PartitionedTable


def catalog_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the catalog table, partitioned by each entry's ``origin``: ``catalog`` or ``labels``."""
    return PartitionedTable(
        spark, path, f"{SKU_CATALOG_SCHEMA}, origin string", ["origin"]
    )


def insert_missing_skus(
    table: PartitionedTable, entries: DataFrame, origin: str
) -> None:
    """Insert entries whose SKU is not yet in the table. Existing entries are never updated."""

    def append_missing(existing: DataFrame) -> DataFrame:
        new_entries = entries.join(existing, "sku", "left_anti").withColumn(
            "origin", lit(origin)
        )
        return existing.where(col("origin") == origin).unionByName(
            new_entries, allowMissingColumns=True
        )

    table.merge(append_missing)
