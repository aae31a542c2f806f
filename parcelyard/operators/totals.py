"""Daily control totals. Duplicate lines are included, returns subtract, and null quantities count as 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from parcelyard.operators.cleaning import all_not_null
from parcelyard.profiles import DAY_KEYS, SHEET_KEYS

POSTAL_CARRIERS = ("USPS", "USPS Priority")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def units() -> Column:
    return total("quantity").alias("units")


def pre_aggregate_lines(routed_lines: DataFrame) -> DataFrame:
    """Group lines by the columns the totals use, with a ``copies`` count. All totals accept this as input."""
    return routed_lines.groupBy(
        *SHEET_KEYS, "sku", "quantity", "broker", "carrier"
    ).agg(count("*").alias("copies"))


def units_by_sku(lines: DataFrame, batch_keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    return (
        _with_copies_and_units(lines)
        .where(all_not_null("sku"))
        .groupBy(*batch_keys, "sku")
        .agg(total("units").alias("units"))
    )


def units_by_merchant_sku(lines: DataFrame) -> DataFrame:
    return units_by_sku(lines, SHEET_KEYS)


def labels_by_sku_quantity(lines: DataFrame) -> DataFrame:
    """Count lines, rather than units, for each SKU and pack size."""
    valid_lines = _with_copies_and_units(lines).where(all_not_null("sku", "quantity"))
    return valid_lines.groupBy(*DAY_KEYS, "sku", "quantity").agg(
        F.sum("copies").alias("labels")
    )


def total_units(lines: DataFrame) -> DataFrame:
    """Return daily grand totals and the units with a null SKU, which the per-SKU totals exclude."""
    units_without_sku = when(col("sku").isNull(), col("units"))
    return (
        _with_copies_and_units(lines)
        .groupBy(*DAY_KEYS)
        .agg(
            F.sum("copies").alias("lines"),
            total("units").alias("units"),
            total(units_without_sku).alias("units_without_sku"),
        )
    )


def postal_units_by_broker(routed_lines: DataFrame) -> DataFrame:
    postal_lines = _with_copies_and_units(routed_lines).where(
        col("carrier").isin(*POSTAL_CARRIERS)
    )
    return postal_lines.groupBy(*DAY_KEYS, "broker").agg(total("units").alias("units"))


def _with_copies_and_units(lines: DataFrame) -> DataFrame:
    copies = col("copies") if "copies" in lines.columns else lit(1)
    return lines.withColumns({"copies": copies, "units": copies * col("quantity")})
